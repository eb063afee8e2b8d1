"""The summary and weekly reports on the sample restaurant's orders, at three clocks."""

from __future__ import annotations

import pytest

from tests.builders import doc, docs_frame, sample_docs, item
from tiffin.operators import lines, sales
from tiffin.plans import reports

# A Sunday, the Sunday before, and a Tuesday whose week has no orders yet.
A, B, C = "2026-03-15 09:15:00", "2026-03-08 08:00:00", "2026-03-17 08:00:00"


@pytest.fixture(scope="module")
def sample(spark):
    return sample_docs(spark)


def summary(docs, as_of):
    return reports.sales_summary(lines.order_lines(docs, as_of), as_of).collect()[0].asDict(True)


def weekly(docs, as_of):
    return reports.weekly_insights(lines.order_lines(docs, as_of), as_of).collect()[0].asDict(True)


@pytest.mark.parametrize("as_of", [A, B, C])
def test_summary_fixed_figures(sample, as_of):
    s = summary(sample, as_of)
    assert s["total_orders"] == 5
    assert s["total_revenue"] == 880.0  # 135 + 200 + 80 + 210 + 255
    assert s["average_order_value"] == 176.0
    assert s["total_items_sold"] == 17  # both copies of K4 count
    assert s["unique_items"] == 5
    assert s["top_item"] == "Onion Tart"
    assert s["top_item_revenue"] == 40.91  # 360 of 880
    assert s["peak_hour"] == 13
    assert s["data_range"] == {"start": "2026-02-20", "end": "2026-03-11", "days": 19}
    assert s["message"] is None


# Per line: K1 2 x 210, K2 2 x 255, K3 2 x 200, K4 2 x 80.
@pytest.mark.parametrize("as_of,current,growth", [(A, 930.0, 66.07), (B, 1490.0, 0.0), (C, 510.0, -47.96)])
def test_summary_rolling_week(sample, as_of, current, growth):
    s = summary(sample, as_of)
    assert s["current_week_revenue"] == current
    assert s["revenue_growth"] == growth
    assert s["last_updated"] == as_of.replace(" ", "T")


def test_week_with_a_week_before(sample):
    w = weekly(sample, A)
    assert (w["current_week"], w["current_week_revenue"], w["previous_week_revenue"],
            w["growth_percent"]) == (11, 465.0, 280.0, 66.07)
    assert (w["best_day"], w["peak_hour"]) == ("Wednesday", 13)
    assert [(t["name"], t["quantity"], t["revenue"]) for t in w["top_items"]] == [
        ("Pea Soup", 3, 195.0), ("Onion Tart", 2, 180.0), ("Rye Bread", 3, 60.0), ("Apple Tea", 1, 30.0)]


def test_week_after_an_empty_one(sample):
    w = weekly(sample, B)
    assert (w["current_week"], w["current_week_revenue"], w["previous_week_revenue"],
            w["growth_percent"]) == (10, 280.0, 0.0, 0.0)
    assert (w["best_day"], w["peak_hour"]) == ("Wednesday", 19)
    assert [(t["name"], t["quantity"]) for t in w["top_items"]] == [("Onion Tart", 2), ("Plum Cake", 2), ("Apple Tea", 2)]


def test_week_without_orders(sample):
    w = weekly(sample, C)
    assert (w["current_week"], w["current_week_revenue"], w["previous_week_revenue"],
            w["growth_percent"]) == (12, 0.0, 465.0, -100.0)
    assert w["best_day"] is None and w["peak_hour"] is None
    assert w["top_items"] == []
    assert w["message"] is None


def test_hourly_slow_hours_and_tables(sample):
    order_lines = lines.order_lines(sample, A)
    hourly = {r["hour"]: float(r["sales"]) for r in sales.hourly_sales(order_lines).collect()}
    assert hourly == {13: 1090, 19: 670}
    assert [r["hour"] for r in sales.slow_hours(order_lines).collect()] == [19]
    tables = {r["table_no"]: r for r in sales.table_performance(order_lines).collect()}
    assert tables["3"]["revenue"] == 410.0 and tables["3"]["is_best"]
    assert tables["5"]["revenue"] == 80.0 and tables["5"]["is_worst"]
    assert sum(r["is_best"] for r in tables.values()) == 1


def test_empty_input_reports(spark):
    empty = docs_frame(spark, [])
    s = summary(empty, A)
    assert s["message"] == "No data available for analytics"
    assert (s["total_orders"], s["total_revenue"], s["average_order_value"],
            s["total_items_sold"], s["unique_items"]) == (0, 0.0, 0.0, 0, 0)
    assert s["top_item"] is None and s["data_range"] is None and s["last_updated"] == "2026-03-15T09:15:00"
    w = weekly(empty, A)
    assert w["message"] == "No data available for weekly insights"
    assert w["current_week"] is None and w["last_updated"] == "2026-03-15T09:15:00"


def test_orders_counted_once_per_line_in_hourly_sales(spark):
    # A three-line order of 100 at 10:00 and a one-line order of 200 at 11:00.
    docs = docs_frame(spark, [
        doc("X1", "1", "1/3/2026, 10:00:00 am", [item("a", 10, 1, 10)] * 3, 100),
        doc("X2", "1", "1/3/2026, 11:00:00 am", [item("b", 10, 1, 10)], 200),
    ])
    assert summary(docs, A)["peak_hour"] == 10


def test_order_key_is_bill_and_total(spark):
    # One bill with totals 10 and 20, two bill-less orders of 5, one order without items.
    docs = docs_frame(spark, [
        doc("Y", "1", "1/3/2026, 10:00:00 am", [item("a")], 10),
        doc("Y", "1", "1/3/2026, 10:00:00 am", [item("a")], 20),
        doc(None, "1", "1/3/2026, 10:00:00 am", [item("a")], 5),
        doc("", "1", "1/3/2026, 10:00:00 am", [item("a")], 5),
        doc("Z", "1", "1/3/2026, 10:00:00 am", [], 99),
    ])
    s = summary(docs, A)
    assert (s["total_orders"], s["total_revenue"]) == (3, 35.0)


def test_rolling_periods_have_no_upper_bound(spark):
    docs = docs_frame(spark, [
        doc("P1", "1", "2026-03-16 09:15:00", [item("a")], 1),
        doc("P2", "1", "2026-03-08 09:15:00", [item("a")], 1),
        doc("P3", "1", "2026-03-01 09:15:00", [item("a")], 1),
        doc("P4", "1", "2026-03-01 09:14:59", [item("a")], 1),
    ])
    labelled = lines.rolling_period_lines(lines.order_lines(docs, A), A)
    got = {r["bill_no"]: r["period"] for r in labelled.collect()}
    assert got == {"P1": "current", "P2": "current", "P3": "previous"}


def test_iso_weeks_pool_years(spark):
    docs = docs_frame(spark, [
        doc("W1", "1", "2026-12-22 10:00:00", [item("a")], 1),
        doc("W2", "1", "2026-12-29 10:00:00", [item("a")], 1),
    ])
    as_of = "2027-01-04 10:00:00"
    labelled = lines.iso_week_lines(lines.order_lines(docs, as_of), as_of)
    assert {r["bill_no"]: r["period"] for r in labelled.collect()} == {"W1": "previous"}


def test_midnight_peak_is_null_in_summary_only(spark):
    docs = docs_frame(spark, [doc("M", "1", "15/3/2026, 12:30:00 am", [item("a", 5, 1, 5)], 5)])
    assert summary(docs, A)["peak_hour"] is None
    assert weekly(docs, A)["peak_hour"] == 0


def test_days_count_whole_periods(spark):
    docs = docs_frame(spark, [
        doc("D1", "1", "1/3/2026, 11:00:00 pm", [item("a")], 1),
        doc("D2", "1", "2/3/2026, 1:00:00 am", [item("a")], 1),
    ])
    assert summary(docs, A)["data_range"]["days"] == 1


def test_weekday_ties_go_to_smallest_name(spark):
    docs = docs_frame(spark, [
        doc("T1", "1", "9/3/2026, 10:00:00 am", [item("a")], 50),
        doc("T2", "1", "13/3/2026, 10:00:00 am", [item("a")], 50),
    ])
    assert weekly(docs, A)["best_day"] == "Friday"


def test_half_even_rounding_of_exact_sums(spark):
    docs = docs_frame(spark, [doc("R", "1", "1/3/2026, 10:00:00 am", [item("a")], "0.125")])
    assert summary(docs, A)["total_revenue"] == 0.12
    docs = docs_frame(spark, [doc("R", "1", "1/3/2026, 10:00:00 am", [item("a")], "2.675")])
    assert summary(docs, A)["total_revenue"] == 2.68


def test_backfill_keeps_years_apart(spark):
    docs = docs_frame(spark, [
        doc("Y1", "1", "2025-12-29 10:00:00", [item("a", 1, 1, 1)], 10),
        doc("Y2", "1", "2026-12-28 10:00:00", [item("a", 1, 1, 1)], 30),
        doc("Y3", "1", "2027-01-04 10:00:00", [item("b", 2, 1, 2)], 60),
    ])
    rows = {(r["iso_year"], r["week"]): r.asDict(True)
            for r in reports.weekly_insights_backfill(lines.order_lines(docs, A)).collect()}
    assert set(rows) == {(2026, 1), (2026, 53), (2027, 1)}
    assert rows[(2026, 1)]["previous_week_revenue"] == 0.0
    assert rows[(2027, 1)]["previous_week_revenue"] == 30.0
    assert rows[(2027, 1)]["growth_percent"] == 100.0
    assert rows[(2027, 1)]["top_items"] == [{"name": "B", "quantity": 1, "revenue": 2.0}]


def test_weekly_revenue_history_matches_backfill(spark, sample):
    order_lines = lines.order_lines(sample, A)
    hist = {(r["iso_year"], r["week"]): float(r["revenue"])
            for r in sales.weekly_revenue_history(order_lines).collect()}
    back = {(r["iso_year"], r["week"]): r["current_week_revenue"]
            for r in reports.weekly_insights_backfill(order_lines).collect()}
    assert hist == back
    assert hist[(2026, 11)] == 465.0


def test_item_leaderboard_share_of_listed_rows(spark):
    rows = [doc(f"L{i}", "1", "1/3/2026, 10:00:00 am", [item(f"item{i:02d}", 1, 1, 10 + i)], 10 + i)
            for i in range(11)]
    board = sales.item_leaderboard(lines.order_lines(docs_frame(spark, rows), A)).collect()
    assert [r["rank"] for r in board] == list(range(1, 11))
    assert board[0]["item_name"] == "Item10"
    listed = sum(10 + i for i in range(1, 11))
    assert board[0]["share"] == round(20 / listed * 100, 1)
