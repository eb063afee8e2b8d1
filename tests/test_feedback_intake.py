"""Feedback statistics and listing, signups, bookings and chat routing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import doc, docs_frame, feedback_frame, item
from tiffin.operators import chat, feedback, intake, lines
from tiffin.schemas import ACCOUNTS, CHAT_MESSAGES, RESERVATIONS, SIGNUPS
from tiffin.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def fb(id_, bill, rating, date=None, ts=None, table="1", user="Asha", text="ok"):
    return (id_, user, table, bill, rating, text, date, ts, T0)


def test_dashboard_counts_missing_ratings_as_zero(spark):
    rows = [fb("a", "B1", 5, "1/3/2026, 1:00:00 pm"), fb("b", "B2", 4, "2/3/2026, 1:00:00 pm"),
            fb("c", "B3", None, "2/3/2026, 9:00:00 am")]
    r = feedback.feedback_dashboard(feedback_frame(spark, rows)).collect()[0]
    assert (r["total_feedback"], r["avg_rating"], r["five_star"], r["avg_stars"]) == (3, 3.0, 1, 3)
    assert r["latest_date"] == "2/3/2026"


def test_dashboard_prefers_timestamp_and_breaks_ties_by_id(spark):
    late = dt.datetime(2027, 1, 1, tzinfo=UTC)
    rows = [fb("z", "B1", 3, "9/9/2026, 1:00:00 pm", ts=late), fb("y", "B2", 3, "8/8/2026, 1:00:00 pm", ts=late),
            fb("x", "B3", 3, "1/1/2099, 1:00:00 pm", ts=dt.datetime(1969, 1, 1, tzinfo=UTC))]
    r = feedback.feedback_dashboard(feedback_frame(spark, rows)).collect()[0]
    assert r["latest_date"] == "8/8/2026"


def test_dashboard_empty(spark):
    r = feedback.feedback_dashboard(feedback_frame(spark, [])).collect()[0]
    assert (r["total_feedback"], r["avg_rating"], r["five_star"], r["avg_stars"], r["latest_date"]) == \
        (0, 0.0, 0, 0, "-")


def test_listing_defaults_and_stars(spark):
    rows = [(None, "", " ", None, 4, "", None, None, T0), ("q", "Ravi", "3", "B9", 7, "nice", "d", None, T0)]
    got = [r.asDict() for r in feedback.feedback_listing(feedback_frame(spark, rows)).collect()]
    assert got[0] == {"id": "N/A", "userName": "Guest", "tableNo": " ", "billNo": "-", "rating": 4,
                      "stars": "★★★★☆", "score": "4/5", "feedback": "No comment", "date": "-"}
    assert got[1]["stars"] is None and got[1]["score"] is None


def test_orphans_and_attach(spark):
    docs = docs_frame(spark, [doc("B1", "1", "", [item("a")], "1"),
                              doc("B1", "1", "", [item("a")], "1",
                                  feedback=[("old", 2, "x")]),
                              doc("B2", "1", "", [item("a")], "1"), doc("", "1", "", [], "1")])
    rows = [fb("f2", "B1", 5, "d"), fb("f2", "B1", 5, "d"), fb("old", "B1", 4, "e"), fb("f1", "B1", 3, "c"),
            fb("o1", "B404", 4), fb("o2", None, 3), fb("o3", "", 3)]
    fbs = feedback_frame(spark, rows)
    assert sorted(r["id"] for r in feedback.orphan_feedback(fbs, docs).collect()) == ["o1", "o2", "o3"]
    merged = feedback.attach_feedback(docs, fbs).collect()
    by_fb = sorted([(r["billNo"], None if r["feedback"] is None else [tuple(e) for e in r["feedback"]])
                    for r in merged], key=str)
    assert ("B2", None) in by_fb and ("", None) in by_fb
    b1 = [f for b, f in by_fb if b == "B1"]
    assert [("f1", 3, "c"), ("f2", 5, "d"), ("old", 4, "e")] in b1
    assert [("f1", 3, "c"), ("f2", 5, "d"), ("old", 2, "x")] in b1


def test_rating_stats(spark):
    docs = docs_frame(spark, [doc("B1", "1", "", [item("tea"), item("Tea"), item("dal")], "1"),
                              doc("B2", "1", "", [item("tea")], "1")])
    fbs = feedback_frame(spark, [fb("a", "B1", 5, table="1"), fb("a", "B1", 5, table="1"),
                                 fb("b", "B1", 3, table="2"), fb("c", "B2", 4, table=None),
                                 fb("d", "B2", 9, table=None)])
    items = {r["item_name"]: (r["votes"], r["avg_rating"], r["five_star"])
             for r in feedback.item_rating_stats(lines.order_lines(docs, "2026-12-30 12:00:00"), fbs).collect()}
    assert items == {"Tea": (3, 4.0, 1), "Dal": (2, 4.0, 1)}
    tables = {r["tableNo"]: (r["feedback"], r["rated"], r["avg_rating"], r["five_star"])
              for r in feedback.table_rating_stats(fbs).collect()}
    assert tables == {"1": (2, 2, 5.0, 2), "2": (1, 1, 3.0, 0), None: (2, 1, 4.0, 0)}


def _signups(spark, rows):
    return spark.createDataFrame(rows, SIGNUPS)


def _accounts(spark, names):
    return spark.createDataFrame(
        [(str(i), n, f"{i}@x.in", "user", T0, None, 0, Decimal(0)) for i, n in enumerate(names)],
        ACCOUNTS)


def test_signups_are_sequential(spark):
    # Made-up registration forms.
    forms = [(1, T0, "Sam", "sam@", True, True, True), (2, T0, "sam", "sam@x.in", True, True, True),
             (3, T0, "SAM", "s@x.in", True, True, True), (4, T0, " al ", "a@x.in", True, True, True),
             (5, T0, "Rita", "r@x.in\n", True, True, False), (6, T0, "bob", "b@x.in", True, False, True),
             (7, T0, "Owner", "o@x.in", True, True, True), (8, T0, "  ", "o@x.in", True, True, True),
             (9, T0, "Kim", "k im@x.in", True, True, True)]
    decided = {r["seq"]: r["status"]
              for r in intake.register_signups(_signups(spark, forms), _accounts(spark, ["owner"])).collect()}
    assert decided == {1: "bad_email", 2: "accepted", 3: "taken", 4: "short_name", 5: "mismatch",
                      6: "missing_field", 7: "taken", 8: "missing_field", 9: "bad_email"}
    avail = {r["seq"]: r["username"] for r in
             intake.available_usernames(_signups(spark, forms), _accounts(spark, ["OWNER"])).collect()}
    assert avail == {1: "Sam", 2: "sam", 3: "SAM", 5: "Rita", 6: "bob", 9: "Kim"}


def test_reservations(spark):
    rows = [(1, T0, "Asha", "98", "2026-03-05", "19:00", "4", ""),
            (2, T0, " ", "98", "2026-02-01", "19:00", "10+", "window"),
            (3, T0, "Asha", "", "2026-03-05", "19:00", "2", ""),
            (4, T0, "Ravi", "97", "", "20:00", "2", ""),
            (5, dt.datetime(2026, 3, 4, 19, 0, tzinfo=UTC), "Ravi", "97", "2026-03-05", "19:00", "", "")]
    booked = intake.book_reservations(spark.createDataFrame(rows, RESERVATIONS))
    got = {r["seq"]: (r["accepted"], r["reject_reason"], r["is_past"]) for r in booked.collect()}
    assert got == {1: (True, None, False), 2: (True, None, True), 3: (False, "missing_field", False),
                   4: (False, "missing_field", None), 5: (True, None, False)}
    demand = {(r["date"], r["time"]): (r["requests"], r["known_guests"], r["unknown_guests"])
              for r in intake.reservation_demand(booked).collect()}
    assert demand == {("2026-03-05", "19:00"): (2, 4, 1), ("2026-02-01", "19:00"): (1, 0, 1)}


def test_chat_routing(spark):
    # Made-up chat messages.
    texts = ["Hello, what PRICE is the menu?", "priceless", "othello", "   ", None, "ＭＥＮＵ",
             "  hi there ", "menù"]
    rows = [(1, i, T0, t) for i, t in enumerate(texts)] + [(1, 0, T0, texts[0])]
    routed = {r["turn"]: (r["text"], r["intent"])
              for r in chat.route_chat_messages(spark.createDataFrame(rows, CHAT_MESSAGES)).collect()}
    assert routed == {0: ("Hello, what PRICE is the menu?", "menu"), 1: ("priceless", "price"),
                      2: ("othello", "hello"), 5: ("ＭＥＮＵ", "fallback"),
                      6: ("hi there", "fallback"), 7: ("menù", "fallback")}
    mix = chat.chat_intent_mix(chat.route_chat_messages(spark.createDataFrame(rows, CHAT_MESSAGES)))
    assert sum(r["messages"] for r in mix.collect()) == 6


def _entry_key(e):
    """Order by feedbackId, rating, date, nulls last."""
    return tuple((v is None, v if v is not None else 0 if i == 1 else "") for i, v in enumerate(e))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attach_feedback_matches_a_brute_force_merge(spark, data_dir, folder):
    tables = str(data_dir / folder)
    docs = read_table(spark, tables, "order_docs")
    fbs = read_table(spark, tables, "feedback_docs")
    by_bill = {}
    for r in fbs.select("billNo", "id", "rating", "date").collect():
        if r["billNo"]:
            by_bill.setdefault(r["billNo"], set()).add((r["id"], r["rating"], r["date"]))
    expect = []
    for d in docs.collect():
        existing = [tuple(e) for e in d["feedback"]] if d["feedback"] is not None else None
        have = {e[0] for e in existing or []}
        fresh = [e for e in by_bill.get(d["billNo"], set()) if d["billNo"] and e[0] not in have]
        merged = sorted((existing or []) + fresh, key=_entry_key)
        expect.append((d["billNo"], d["received_at"], merged if merged else existing))
    got = [(r["billNo"], r["received_at"], None if r["feedback"] is None else [tuple(e) for e in r["feedback"]])
           for r in feedback.attach_feedback(docs, fbs).collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)
