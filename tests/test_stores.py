"""Stores connect runs: what one job accepts, later jobs read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import doc, docs_frame, item
from tiffin.operators import lines
from tiffin.plans import jobs
from tiffin.schemas import ACCOUNTS
from tiffin.sources.ingest import ingest_orders

CLOCK = "2026-12-30 12:00:00"


def test_accepted_names_are_taken_in_the_next_batch(spark, tiny_dir, tmp_path):
    store = str(tmp_path / "accounts")
    first = jobs.register_signups_job(spark, tiny_dir, store)
    accepted = {r["username"] for r in first.where("status = 'accepted'").collect()}
    assert accepted
    again = jobs.register_signups_job(spark, tiny_dir, store)
    assert again.where("status = 'accepted'").count() == 0
    stored = spark.read.parquet(store)
    assert stored.columns == ACCOUNTS.fieldNames()
    rows = stored.collect()
    assert len(rows) == len(accepted) and {r["username"] for r in rows} == accepted
    assert all(r["type"] == "user" and r["orderCount"] == 0 and r["totalSpent"] == 0
               and r["lastLogin"] is None and r["createdAt"] and r["id"] for r in rows)


def test_runs_without_a_store_decide_the_same(spark, tiny_dir):
    one, two = (jobs.register_signups_job(spark, tiny_dir) for _ in range(2))
    assert one.exceptAll(two).count() == 0 and one.where("status = 'accepted'").count() > 0


def test_posted_orders_are_in_the_next_summary(spark, tiny_dir, tmp_path):
    store = str(tmp_path / "orders")
    before = jobs.sales_summary_job(spark, tiny_dir, CLOCK, str(tmp_path / "a"), store).first()
    # An order made up for the test.
    ingest_orders(docs_frame(spark, [doc("", "3", None, [item("Test Pie", 50, 2, 100)], 100)]), store)
    after = jobs.sales_summary_job(spark, tiny_dir, CLOCK, str(tmp_path / "b"), store).first()
    assert after["total_orders"] == before["total_orders"] + 1
    assert after["total_items_sold"] == before["total_items_sold"] + 2


def test_bookings_are_not_added_to_a_broken_store(spark, tiny_dir, tmp_path):
    store = tmp_path / "bookings"
    store.mkdir()
    # Deliberately corrupted: no Parquet file.
    (store / "part-0.parquet").write_text("no table")
    with pytest.raises(Exception):
        jobs.book_reservations_job(spark, tiny_dir, str(store))
    assert [f.name for f in store.iterdir() if not f.name.startswith(".")] == ["part-0.parquet"]


@pytest.mark.parametrize("row,reason", [
    (("B1", "1", None, [item("Pie", 5, 1, 5)], 10 ** 15), "bad_total"),
    (("B2", "1", None, [item("Pie", 5, 3_000_000_000, 5)], 5), "bad_item"),
    (("B3", "1", None, [item("Pie", "1e30", 1, 5)], 5), "bad_item"),
])
def test_numbers_too_large_for_the_line_table_are_set_aside(spark, row, reason):
    docs = docs_frame(spark, [doc(*row)])
    assert [r["reject_reason"] for r in lines.order_rejects(docs).collect()] == [reason]
    assert lines.order_lines(docs, CLOCK).agg(F.count("*")).first()[0] == 0
