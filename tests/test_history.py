"""Sales, guests and carts over time, against figures worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import doc, docs_frame, feedback_frame, item, sample_docs
from tiffin.operators import accounts, feedback, lines, sales
from tiffin.schemas import ACCOUNTS

NOON = dt.datetime(2026, 3, 12, 12)


def utc(*fields):
    return dt.datetime(*fields, tzinfo=dt.timezone.utc)


def found(frame, *columns):
    return {tuple(row) for row in frame.select(*columns).collect()}


@pytest.fixture(scope="module")
def history(spark):
    return lines.order_lines(sample_docs(spark), NOON).cache()


@pytest.fixture(scope="module")
def with_evening_soup(spark):
    """The sample and one more order of table 8, with soup at another price."""
    more = docs_frame(spark, [doc("K6", "8", "11/3/2026, 9:00:00 pm", [item("pea soup", 60, 1, 60)], 60)])
    return lines.order_lines(sample_docs(spark).unionByName(more), NOON).cache()


def test_monthly_sales(history):
    assert found(sales.monthly_sales(history), "year", "month", "orders", "revenue", "items_sold", "unique_items") == {
        (2026, 2, 1, 135, 2, 2), (2026, 3, 4, 745, 15, 5)}


def test_weekly_item_sales(history):
    assert found(sales.weekly_item_sales(history), "iso_year", "week", "rank", "item_name", "quantity", "revenue") == {
        (2026, 8, 1, "Plum Cake", 1, 70), (2026, 8, 2, "Pea Soup", 1, 65),
        (2026, 10, 1, "Onion Tart", 2, 180), (2026, 10, 2, "Plum Cake", 2, 140), (2026, 10, 3, "Apple Tea", 2, 60),
        (2026, 11, 1, "Pea Soup", 3, 195), (2026, 11, 2, "Onion Tart", 2, 180), (2026, 11, 3, "Rye Bread", 3, 60),
        (2026, 11, 4, "Apple Tea", 1, 30)}


def test_weekday_hour_sales(history):
    assert found(sales.weekday_hour_sales(history), "day_of_week", "hour", "line_sales", "order_revenue", "orders") == {
        ("Friday", 19, 270, 135, 1), ("Wednesday", 19, 400, 200, 1), ("Friday", 13, 160, 80, 1),
        ("Monday", 13, 420, 210, 1), ("Wednesday", 13, 510, 255, 1)}


def test_payment_mode_mix(history):
    assert found(sales.payment_mode_mix(history), "payment_mode", "orders", "revenue") == {
        ("UPI", 2, 335), ("Cash", 2, 335), ("Card", 1, 210)}


def test_table_turnover(with_evening_soup):
    of_table = sales.table_turnover(with_evening_soup).filter("table_no = '8'")
    first, last = (dt.datetime(2026, 3, 11, *t) for t in ((13, 40), (21, 0)))
    evening = dt.datetime(2026, 2, 20, 19, 30)
    assert found(of_table, "day", "orders", "revenue", "lines", "first_order_at", "last_order_at") == {
        (dt.date(2026, 2, 20), 1, 135, 2, evening, evening), (dt.date(2026, 3, 11), 2, 315, 3, first, last)}


def test_item_price_history(with_evening_soup):
    prices = sales.item_price_history(with_evening_soup).filter("item_name in ('Pea Soup', 'Rye Bread')")
    start, end = dt.date(2026, 2, 20), dt.date(2026, 3, 11)
    assert found(prices, "item_name", "item_price", "lines", "first_day", "last_day", "other_prices") == {
        ("Pea Soup", 65, 2, start, end, 1), ("Pea Soup", 60, 1, end, end, 1), ("Rye Bread", 20, 1, end, end, 0)}


def test_late_arrivals(spark):
    morning = "1/1/2026, 10:00:00 am"
    docs = docs_frame(spark, [
        doc("A", "1", morning, [], 1, received=utc(2026, 1, 1, 5, 30)),
        doc("B", "1", morning, [], 1, received=utc(2026, 1, 1, 5, 30, 1)),
        doc("C", "1", "30/12/2025, 5:30:00 am", [], 1, received=utc(2026, 1, 1)),
        doc("D", "1", None, [], 1, received=utc(2025, 12, 31, 18, 30)),
        doc("E", "1", None, [], 1, received=utc(2025, 12, 31, 18, 29)),
    ])
    late = lines.late_arrivals(docs, NOON)
    assert found(late, "day", "documents", "dated", "late", "very_late", "max_delay_seconds") == {
        (dt.date(2026, 1, 1), 4, 3, 2, 1, 172800), (dt.date(2025, 12, 31), 1, 0, 0, 0, None)}


def test_rating_trend(spark):
    sunday = utc(2026, 1, 4, 18, 29)
    rows = [(f"f{i}", "Ana", "1", "K1", rating, None, None, None, sunday) for i, rating in enumerate((5, 4, 0, None, 5))]
    rows.append(("f9", "Ana", "1", "K1", 6, None, None, None, sunday + dt.timedelta(minutes=1)))
    trend = {(r["iso_year"], r["week"]): r for r in feedback.rating_trend(feedback_frame(spark, rows)).collect()}
    week, following = trend[2026, 1], trend[2026, 2]
    assert (week["feedback"], week["rated"], float(week["avg_rating"]), float(week["five_star_share"])) == (5, 3, 4.67, 66.7)
    assert (following["feedback"], following["rated"], following["avg_rating"], following["five_star_share"]) == (1, 0, None, None)


def test_account_order_totals(spark):
    created = utc(2025, 1, 1)
    known = spark.createDataFrame(
        [(name, name, f"{name}@example.org", "user", created, None, 7, Decimal(7)) for name in ("Ana", "Bo")], ACCOUNTS)
    first = doc("K1", "1", "1/2/2026, 1:00:00 pm", [item("Tea", 30, 1, 30), item("Cake", 70, 1, 70)], 100, user="ana")
    second = doc("K2", "1", "2/2/2026, 1:00:00 pm", [item("Tea", 30, 1, 30)], 30, user="Ana")
    totals = accounts.account_order_totals(known, lines.order_lines(docs_frame(spark, [first, first, second]), NOON))
    assert found(totals, "username", "orderCount", "totalSpent") == {("Ana", 2, 130), ("Bo", 0, 0)}
