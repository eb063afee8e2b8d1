"""Standalone measures agree with the reports, and the opt-in corrections behave as stated."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import doc, docs_frame, feedback_frame, item, sample_docs
from tiffin.operators import feedback, lines, measures
from tiffin.plans import reports

A, B = "2026-03-15 12:33:04", "2026-03-08 08:00:00"


def one(df):
    return df.collect()[0].asDict(True)


@pytest.mark.parametrize("as_of", [A, B])
def test_measures_equal_report_fields(spark, as_of):
    order_lines = lines.order_lines(sample_docs(spark), as_of)
    s = one(reports.sales_summary(order_lines, as_of))
    w = one(reports.weekly_insights(order_lines, as_of))
    assert one(measures.order_kpis(order_lines)) == {k: s[k] for k in
                                                     ("total_orders", "total_revenue", "average_order_value")}
    assert one(measures.item_kpis(order_lines)) == {k: s[k] for k in ("total_items_sold", "unique_items")}
    assert one(measures.top_item(order_lines)) == {k: s[k] for k in ("top_item", "top_item_revenue")}
    rolling = one(measures.rolling_revenue_growth(order_lines, as_of))
    assert (rolling["current_week_revenue"], rolling["revenue_growth"]) == \
        (s["current_week_revenue"], s["revenue_growth"])
    assert one(measures.peak_hour(order_lines))["peak_hour"] == s["peak_hour"]
    assert one(measures.data_range(order_lines))["data_range"] == s["data_range"]
    growth = one(measures.weekly_revenue_growth(order_lines, as_of))
    assert growth == {k: w[k] for k in ("current_week_revenue", "previous_week_revenue", "growth_percent")}
    assert one(measures.weekly_best_day(order_lines, as_of))["best_day"] == w["best_day"]
    assert one(measures.weekly_peak_hour(order_lines, as_of))["peak_hour"] == w["peak_hour"]
    top = [(r["name"], r["quantity"], r["revenue"]) for r in
           measures.weekly_top_items(order_lines, as_of).orderBy("rank").collect()]
    assert top == [(t["name"], t["quantity"], t["revenue"]) for t in w["top_items"]]


def test_order_grain_counts_an_order_once_per_hour(spark):
    # A three-line order of 100 at 10:00 and a one-line order of 200 at 11:00.
    docs = docs_frame(spark, [
        doc("X1", "1", "1/3/2026, 10:00:00 am", [item("a", 10, 1, 10)] * 3, 100),
        doc("X2", "1", "1/3/2026, 11:00:00 am", [item("b", 10, 1, 10)], 200),
    ])
    order_lines = lines.order_lines(docs, A)
    assert one(reports.sales_summary(order_lines, A))["peak_hour"] == 10
    assert one(reports.sales_summary(order_lines, A, grain="order"))["peak_hour"] == 11
    as_of = "2026-03-01 12:00:00"
    assert one(reports.weekly_insights(order_lines, as_of))["peak_hour"] == 10
    assert one(reports.weekly_insights(order_lines, as_of, grain="order"))["peak_hour"] == 11
    assert one(reports.sales_summary(order_lines, as_of, grain="order"))["current_week_revenue"] == 300.0
    assert one(reports.sales_summary(order_lines, as_of))["current_week_revenue"] == 500.0


def test_match_year_compares_whole_weeks(spark):
    docs = docs_frame(spark, [
        doc("W1", "1", "2026-12-22 10:00:00", [item("a", 1, 1, 1)], 10),
        doc("W2", "1", "2026-12-29 10:00:00", [item("a", 1, 1, 1)], 30),
        doc("W3", "1", "2027-01-05 10:00:00", [item("a", 1, 1, 1)], 50),
    ])
    as_of = "2027-01-04 10:00:00"
    order_lines = lines.order_lines(docs, as_of)
    pooled = one(reports.weekly_insights(order_lines, as_of))
    exact = one(reports.weekly_insights(order_lines, as_of, match_year=True))
    assert (pooled["current_week_revenue"], pooled["previous_week_revenue"]) == (50.0, 10.0)
    assert (exact["current_week_revenue"], exact["previous_week_revenue"]) == (50.0, 30.0)
    assert exact["current_week"] == 1


def test_line_defaults_and_calendar_columns(spark):
    row = spark.createDataFrame([(None, None, None, None)],
                                "bill_no string, customer string, quantity int, date timestamp_ntz")
    filled = measures.apply_line_defaults(row.withColumn("payment_mode", row["bill_no"])).collect()[0]
    assert (filled["bill_no"], filled["customer"], filled["quantity"], filled["payment_mode"]) == \
        ("", "Guest", 1, "Cash")
    dated = spark.createDataFrame([("2026-03-15 13:05:00",)], "d string").selectExpr(
        "CAST(d AS TIMESTAMP_NTZ) AS date")
    cal = measures.add_calendar_columns(dated).collect()[0]
    assert (cal["hour"], cal["day_of_week"], cal["week_number"], cal["year"]) == (13, "Sunday", 11, 2026)


def test_latest_feedback(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "u", "1", "b", 5, "", "1/3/2026, 1:00:00 pm", None, t0),
            ("b", "u", "1", "b", 4, "", "2/3/2026, 1:00:00 pm", None, t0)]
    assert one(feedback.latest_feedback(feedback_frame(spark, rows)))["latest_date"] == "2/3/2026"
