"""Results do not depend on the session time zone, daylight saving included."""

from __future__ import annotations

import pytest

from tiffin.plans import jobs

ZONES = ["America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"]


def _run(spark, zone, fn, tables_dir, columns):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(map(str, fn(spark, tables_dir).select(*columns).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("zone", ZONES)
@pytest.mark.parametrize("fn,columns", [
    (jobs.parse_order_dates_job, ["billNo", "raw_date", "date", "date_imputed"]),
    (jobs.ingest_orders_job, ["billNo", "date"]),
    (jobs.ingest_feedback_job, ["id", "date"]),
    (jobs.chat_intent_mix_job, ["day", "intent", "messages"]),
    (jobs.book_reservations_job, ["seq", "accepted", "is_past"]),
    (jobs.feedback_dashboard_job, ["total_feedback", "avg_rating", "latest_date"]),
    (jobs.late_arrivals_job, ["day", "documents", "late", "max_delay_seconds"]),
    (jobs.daily_sales_job, ["day", "orders", "revenue"]),
    (jobs.explode_order_items_job, ["billNo", "line_pos", "date"]),
    (jobs.rolling_period_lines_job, ["bill_no", "date", "day_of_week", "week_number", "period"]),
    (jobs.weekly_item_sales_job, ["iso_year", "week", "item_name", "rank"]),
    (jobs.sales_summary_job, ["total_orders", "peak_hour", "data_range"]),
])
def test_same_results_in_any_session_zone(spark, tiny_dir, zone, fn, columns):
    assert _run(spark, zone, fn, tiny_dir, columns) == _run(spark, "UTC", fn, tiny_dir, columns)
