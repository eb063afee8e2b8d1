"""The line builder: defaults, quarantine, item names and order dates."""

from __future__ import annotations

import datetime as dt

from tests.builders import doc, docs_frame, item
from tiffin.operators import lines

CLOCK = "2026-12-30 12:00:00"


def test_dates_day_first_then_year_first_else_clock(spark):
    raw = ["3/6/2025, 9:31:05 pm", "03/06/2025, 09:31:05 PM", "3/6/2025, 9:31:05 pm",
           "3/6/2025,  9:31:05  pm", "2025-06-03 09:52:16", "2025-6-3 9:52:16",
           "3/15/2026, 1:02:03 PM", "2026-01-02T03:04:05", "", None, " 3/6/2025, 9:31:05 pm",
           "31/2/2026, 1:00:00 pm", "3/6/2025, 12:05:00 am", "3/6/2025, 12:05:00 pm",
           "3/6/2025, 1:02:60 pm", "2025-06-03 09:52:16.5"]
    docs = docs_frame(spark, [doc(str(i), "1", r, [], 1) for i, r in enumerate(raw)])
    got = {r["billNo"]: (r["date"], r["date_imputed"])
           for r in lines.parse_order_dates(docs, CLOCK).collect()}
    clock = dt.datetime(2026, 12, 30, 12)
    expect = [dt.datetime(2025, 6, 3, 21, 31, 5)] * 4 + [dt.datetime(2025, 6, 3, 9, 52, 16)] * 2 + \
        [None] * 5 + [None, dt.datetime(2025, 6, 3, 0, 5), dt.datetime(2025, 6, 3, 12, 5), None, None]
    for i, want in enumerate(expect):
        if want is None:
            assert got[str(i)] == (clock, True), raw[i]
        else:
            assert got[str(i)] == (want, False), raw[i]


def test_item_names_title_case_by_letter_runs(spark):
    names = ["grilled-seafood", "chef's special", "7up can", "  Paneer\ttikka\n", "PANI  PURI",
             None, "", "ścierka ŻUREK", "मसाला dosa"]
    docs = docs_frame(spark, [doc("1", "1", "", [item(n) for n in names], 1)])
    got = {r["raw_name"]: r["item_name"] for r in lines.normalize_item_names(docs).collect()}
    assert got == {"grilled-seafood": "Grilled-Seafood", "chef's special": "Chef'S Special",
                   "7up can": "7Up Can", "  Paneer\ttikka\n": "Paneer\tTikka",
                   "PANI  PURI": "Pani  Puri", None: "", "": "", "ścierka ŻUREK": "Ścierka Żurek",
                   "मसाला dosa": "मसाला Dosa"}


def test_defaults_and_truncation(spark):
    docs = docs_frame(spark, [
        (None, None, None, [("Tea", "12.5", None, None), None, ("Dal", " 40 ", "2.7", "80")],
         None, None, "1/1/2026, 1:00:00 pm", None, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)),
    ])
    rows = [r.asDict() for r in lines.order_lines(docs, CLOCK).orderBy("line_pos").collect()]
    assert [(r["bill_no"], r["table_no"], r["customer"], r["payment_mode"]) for r in rows] == \
        [("", "", "Guest", "Cash")] * 3
    assert [(r["item_name"], float(r["item_price"]), r["quantity"], float(r["item_total"]))
            for r in rows] == [("Tea", 12.5, 1, 0.0), ("", 0.0, 1, 0.0), ("Dal", 40.0, 2, 80.0)]
    assert [r["line_pos"] for r in rows] == [0, 1, 2]
    assert all(float(r["order_total"]) == 0 for r in rows)


def test_rejects_and_lines_partition_the_documents(spark):
    docs = docs_frame(spark, [
        doc("ok", "1", "", [item("a", "10", "1", "10")], "10"),
        doc("badtotal", "1", "", [item("a", "x", "1", "10")], "abc"),
        doc("emptytotal", "1", "", [item("a")], ""),
        doc("baditem", "1", "", [item("a", "10", "1", "ten")], "10"),
        doc("noitems", "1", "", [], "zz"),
        doc("nullitems", "1", "", None, "5"),
        doc("spaces", "1", "", [item("a", " 7 ", None, "\t7\n")], " 7 "),
        doc("inf", "1", "", [item("a", "Infinity")], "7"),
    ])
    rejects = {r["billNo"]: r["reject_reason"] for r in lines.order_rejects(docs).collect()}
    assert rejects == {"badtotal": "bad_total", "emptytotal": "bad_total", "baditem": "bad_item",
                       "noitems": "bad_total", "inf": "bad_item"}
    kept = {r["bill_no"] for r in lines.order_lines(docs, CLOCK).collect()}
    assert kept == {"ok", "spaces"}


def test_explode_keeps_raw_text_and_repeats(spark):
    d = doc("r", "1", "x", [item("A ", "1.0", "2", "2"), None], "2")
    docs = docs_frame(spark, [d, d])
    rows = lines.explode_order_items(docs).collect()
    assert len(rows) == 4
    assert {(r["line_pos"], r["name"], r["price"]) for r in rows} == {(0, "A ", "1.0"), (1, None, None)}


def test_dedupe_and_duplicate_bills(spark):
    a = doc("B1", "1", "d", [item("a", "1", "1", "1")], "1")
    edited = doc("B1", "1", "d", [item("a", "1", "1", "1")], "2")
    nulltotal = doc("B1", "1", "d", [item("a", "1", "1", "1")], None)
    docs = docs_frame(spark, [a, a, edited, nulltotal, doc("B2", "1", "d", [], "1"), doc("", "", "", [], "1"),
                              doc("", "", "", [], "1")])
    assert lines.dedupe_order_docs(docs).count() == 5
    dup = {r["billNo"]: r for r in lines.duplicate_bills(docs).collect()}
    assert set(dup) == {"B1"}
    assert (dup["B1"]["docs"], dup["B1"]["distinct_docs"], dup["B1"]["distinct_totals"]) == (4, 3, 3)


def test_item_name_variants(spark):
    docs = docs_frame(spark, [doc("1", "1", "", [item("Tea"), item("tea "), item("TEA"), item("Tea"),
                                                 item("Dal"), item(None)], "1")])
    got = {r["item_name"]: (r["variants"], r["items"]) for r in lines.item_name_variants(docs).collect()}
    assert got == {"Tea": (["TEA", "Tea", "tea "], 4)}
