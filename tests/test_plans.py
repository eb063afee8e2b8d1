"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tiffin.operators import lines, sales
from tiffin.plans import reports
from tiffin.sources.documents import scan_order_docs
from tiffin.sources.tables import read_table

CLOCK = "2026-12-30 12:00:00"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> list[list[str]]:
    """The columns each Parquet scan reads."""
    return [[c.split("#")[0] for c in cols.split(",")]
            for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_summary_is_one_pruned_scan(spark, tiny_dir):
    docs = scan_order_docs(spark, f"{tiny_dir}/order_docs.parquet")
    plan = plan_of(reports.sales_summary(lines.order_lines(docs, CLOCK), CLOCK))
    scans = scanned_columns(plan)
    assert scans == [["billNo", "items", "total", "date"]]
    assert "Expand" in plan


def test_line_scans_read_only_needed_columns(spark, tiny_dir):
    docs = scan_order_docs(spark, f"{tiny_dir}/order_docs.parquet")
    plan = plan_of(sales.item_sales(lines.order_lines(docs, CLOCK)))
    # Item sums need neither bills nor dates: the date parsing is pruned away too.
    assert scanned_columns(plan) == [["items", "total"]]
