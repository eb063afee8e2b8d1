"""Approximate measures stay within their stated error of the exact answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import doc, docs_frame, item
from tiffin.operators import approx, lines, sales
from tiffin.plans import jobs
from tiffin.sources.documents import scan_order_docs
from tiffin.sources.tables import table_path

CLOCK = "2026-12-30 12:00:00"


@pytest.fixture(scope="module")
def order_lines(spark, small_dir):
    return lines.order_lines(scan_order_docs(spark, table_path(small_dir, "order_docs")), CLOCK)


def within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def test_daily_order_estimates(order_lines):
    exact = {r["day"]: r["orders"] for r in sales.daily_sales(order_lines).collect()}
    rows = approx.approx_order_count(order_lines).collect()
    assert {r["day"] for r in rows} == set(exact)
    good = sum(within(r["orders_estimate"], exact[r["day"]]) for r in rows)
    assert good >= 0.95 * len(rows)
    assert all(r["orders_estimate"] > 0 for r in rows)
    total = order_lines.select("bill_no", "order_total").distinct().count()
    assert all(within(r["total_estimate"], total) for r in rows)


def test_weekly_unique_item_estimates(order_lines):
    exact = {(r["iso_year"], r["week"]): r["n"] for r in
             order_lines.groupBy(sales.iso_year(F.col("date")).alias("iso_year"),
                                 F.col("week_number").alias("week"))
             .agg(F.count_distinct("item_name").alias("n")).collect()}
    rows = approx.approx_unique_items(order_lines).collect()
    assert {(r["iso_year"], r["week"]) for r in rows} == set(exact)
    good = sum(within(r["unique_items_estimate"], exact[(r["iso_year"], r["week"])]) for r in rows)
    assert good >= 0.95 * len(rows) and all(r["unique_items_estimate"] >= 1 for r in rows)


def _check_top(order_lines, k, eps):
    exact = {r["item_name"]: float(r["revenue"]) for r in sales.item_sales(order_lines).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    rows = approx.approx_top_items(order_lines, k=k, epsilon=eps).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    returned = {r["item_name"] for r in rows}
    for r in rows:
        assert exact[r["item_name"]] >= kth - eps * total
        assert abs(r["revenue_estimate"] - exact[r["item_name"]]) <= eps * total + 1e-6
    for name, revenue in exact.items():
        if revenue > kth + eps * total:
            assert name in returned


def test_top_items_bounds_on_stored_orders(order_lines):
    _check_top(order_lines, 10, 0.001)


def test_top_items_bounds_when_counters_overflow(spark):
    # Made-up long tail: many more items than counters, spread over partitions.
    rng = random.Random(7)
    rows = [doc(str(i), "1", "1/3/2026, 1:00:00 pm", [item(f"dish {rng.randrange(400)}", 1, 1,
                                                            rng.choice([5, 10, 400]))], 1)
            for i in range(3000)]
    docs = docs_frame(spark, rows).repartition(6)
    _check_top(lines.order_lines(docs, CLOCK), 5, 0.02)


def test_jobs_wire_the_estimates(spark, tiny_dir):
    assert jobs.approx_top_items_job(spark, tiny_dir).count() == 10
