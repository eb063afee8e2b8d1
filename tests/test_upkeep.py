"""Stores that grow: repeated runs add nothing twice, and later reports see what was added."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import doc, docs_frame, item, sample_docs
from tiffin.operators import intake, lines, sales
from tiffin.plans import jobs, upkeep
from tiffin.schemas import ORDER_DOCS
from tiffin.sources.json_lines import import_json_lines, scan_json_lines
from tiffin.sources.line_table import read_lines
from tiffin.sources.reports import read_report
from tiffin.sources.store import read_batches
from tiffin.sources.tables import read_table

CLOCK = "2026-03-15 09:15:00"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loading_orders_changes_their_weeks_only(spark, tmp_path):
    home, docs = str(tmp_path), sample_docs(spark)
    # K1 and K2 are of week 11, K3 and K4 of week 10, K5 of week 8.
    known = docs.where("billNo IN ('K5', 'K3', 'K1')")
    upkeep.load_orders(known, home, "first", CLOCK)
    late = docs.where("billNo IN ('K4', 'K2')").unionByName(docs_frame(spark, [
        doc("K3", "3", "5/3/2026, 7:05:00 pm", [item("Rye Bread", 20, 1, 20)], 200),  # the pair (K3, 200) again
        doc("K9", "1", "5/3/2026, 7:05:00 pm", [item("Rye Bread", "?", 1, 20)], 20)]))  # unreadable price
    changed = upkeep.load_orders(late, home, "second", CLOCK)
    assert rows(changed.select("iso_year", "week", "new_lines", "orders_before", "orders_after",
                               F.col("revenue_before").cast("int"), F.col("revenue_after").cast("int"))) == [
        (2026, 10, 3, 1, 2, 200, 280), (2026, 11, 2, 1, 2, 210, 465)]
    assert rows(upkeep.load_orders(late, home, "second", CLOCK)) == rows(changed)
    table = read_lines(spark, f"{home}/order_lines")
    assert rows(table) == rows(lines.order_lines(known.unionByName(late), CLOCK))
    assert [r["billNo"] for r in spark.read.parquet(*map(str, tmp_path.glob("order_rejects/*/*"))).collect()] == ["K9"]


def test_a_week_across_new_year_is_one_week(spark, tmp_path):
    old, new = (docs_frame(spark, [doc(bill, "1", date, [item("Tea", 5, 1, 5)], 5)])
                for bill, date in (("N1", "2025-12-30 10:00:00"), ("N2", "2026-01-02 10:00:00")))
    upkeep.load_orders(old, str(tmp_path), "old", CLOCK)
    (week,) = upkeep.load_orders(new, str(tmp_path), "new", CLOCK).collect()
    assert (week["iso_year"], week["week"], week["orders_before"], week["orders_after"]) == (2026, 1, 1, 2)


def test_placed_orders_are_counted_once(spark, tiny_dir, tmp_path):
    home = str(tmp_path)
    before = jobs.sales_summary_job(spark, tiny_dir, publish_to=f"{home}/before").first()
    after = upkeep.place_orders_job(spark, tiny_dir, home=home).first()
    accepted = jobs.validate_checkouts_job(spark, tiny_dir).where("accepted")
    stored = read_batches(spark, f"{home}/orders", upkeep.PLACED)
    assert rows(stored.select("checkout")) == rows(accepted.select("seq"))
    assert after["total_items_sold"] - before["total_items_sold"] == accepted.agg(F.sum("n_items")).first()[0]
    assert upkeep.place_orders_job(spark, tiny_dir, home=home).first() == after
    assert read_report(spark, f"{home}/snapshots", "weekly").first()["current_week_revenue"] >= 0


def test_manager_report_agrees_with_its_parts(spark, tiny_dir, tmp_path):
    report = upkeep.manager_report_job(spark, tiny_dir, home=str(tmp_path)).first()
    cleaned = jobs.order_lines_job(spark, tiny_dir)
    assert [tuple(t) for t in report["top_items"]] == [tuple(t) for t in sales.item_leaderboard(cleaned).orderBy("rank").collect()]
    assert report["slow_hours"] == [r["hour"] for r in sales.slow_hours(cleaned).collect()]
    tables = sales.table_performance(cleaned)
    assert report["best_table"] == tables.where("is_best").first()["table_no"]
    assert report["worst_table"] == tables.where("is_worst").first()["table_no"]
    summary = read_report(spark, f"{tmp_path}/snapshots", "summary").first()
    assert all(report[c] == summary[c] for c in ("total_revenue", "total_orders", "average_order_value", "total_items_sold", "data_range"))
    assert report["top_items"][0]["item_name"] in (tmp_path / "report.html").read_text("utf-8")


def test_manager_report_without_orders(spark, tmp_path):
    cleaned = upkeep.clean_and_publish(docs_frame(spark, []), str(tmp_path), CLOCK)
    report = upkeep.manager_report(cleaned, read_report(spark, f"{tmp_path}/snapshots", "summary")).first()
    assert tuple(report) == (0.0, 0, 0.0, 0, [], [], None, None, None)
    assert "Management report" in upkeep.report_page(report)


def test_refreshed_accounts_take_their_names(spark, tiny_dir, tmp_path):
    store = str(tmp_path / "accounts")
    first = upkeep.refresh_accounts_job(spark, tiny_dir, store=store)
    accounts, signups = (read_table(spark, tiny_dir, n) for n in ("accounts", "signups"))
    accepted = intake.register_signups(signups, accounts).where("status = 'accepted'").count()
    assert accepted and first.count() == accounts.count() + accepted
    assert intake.register_signups(signups, first).where("status = 'accepted'").count() == 0
    assert rows(upkeep.refresh_accounts_job(spark, tiny_dir, store=store)) == rows(first)


def test_json_lines_set_broken_lines_aside(spark, tmp_path):
    # Documents made up for the test; four lines are deliberately corrupted.
    good = ['{"billNo":"B1","total":"5","items":[{"name":" a\\n\\u00e9 ","quantity":2}],"received_at":"2026-01-02T03:04:05.000006Z"}',
            '{"billNo":"B2","items":[]}', '{}', '{"billNo":"B1","total":240.50}']
    bad = ['{"billNo":"B3"', '{"billNo":"B4"}{"billNo":"B6"}', "[1]", '{"billNo":"B5","feedback":[{"rating":"much"}]}']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text("\n".join([good[0], bad[0], "", *good[1:]]) + "\n", "utf-8")
    (tmp_path / "in" / "b.jsonl").write_text("\n".join(bad[1:]), "utf-8")
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "broken")
    found = import_json_lines(spark, str(tmp_path / "in"), ORDER_DOCS, store, quarantine)
    assert sorted((r["billNo"] or "", r["total"]) for r in found.collect()) == [("", None), ("B1", "240.5"), ("B1", "5"), ("B2", None)]
    first = found.where("total = '5'").first()
    assert first["items"][0]["name"] == " a\né " and first["items"][0]["quantity"] == "2"
    assert found.where("total = '5'").select(F.unix_micros("received_at")).first()[0] % 1_000_000 == 6
    assert found.where("billNo = 'B2'").first()["items"] == []
    assert sorted(r["line"] for r in spark.read.parquet(quarantine).collect()) == sorted(bad)
    assert scan_json_lines(spark, str(tmp_path / "in"), ORDER_DOCS).count() == 8
