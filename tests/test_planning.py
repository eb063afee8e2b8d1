"""Dish pairs, suggestions, forecasts, retention and payment mix on hand-worked orders (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import doc, docs_frame, item
from tiffin.operators import baskets, customers, forecast, lines, sales
from tiffin.plans import jobs

CLOCK = "2026-12-30 12:00:00"


def order(bill, *names, user="Guest", date="1/3/2026, 10:00:00 am", total=10, pay="Cash"):
    return doc(bill, "1", date, [item(n, 5, 1, 5) for n in names], total, pay, user)


@pytest.fixture(scope="module")
def meals(spark):
    return docs_frame(spark, [
        order("1", "tea", "Bun", " TEA "), order("1", "tea", "Bun", " TEA "),  # stored twice
        order("1", "Bun", "Tea"), order("2", "Tea"), order("3", "Soup", "", None), order("4", None, ""),
        order("5", "Tea", "Bun", total="?"), order("6", "Soup", "Tea")])


def test_dishes_bought_together(meals):
    found = {(r["item_a"], r["item_b"]): tuple(r)[2:] for r in baskets.dishes_bought_together(meals).collect()}
    # Five orders: tea in four, buns in two, soup in two.
    assert found == {("Bun", "Tea"): (2, 100.0, 50.0, 1.25), ("Soup", "Tea"): (1, 50.0, 25.0, 0.625)}


def test_cart_suggestions(spark, meals):
    state = spark.createDataFrame([("a", "BUN"), ("b", "tea"), ("c", "Soup"), ("d", "tea"), ("d", "bun"), ("e", None)],
                                  "cart_id string, name string")
    found = sorted(map(tuple, baskets.cart_suggestions(state, meals).collect()))
    assert found == [("a", 1, "Tea", 2), ("b", 1, "Bun", 2)]


def test_forecast_beats_repeating_the_last_week_and_ignores_what_follows(spark, small_dir):
    history = jobs._lines(spark, small_dir, CLOCK)
    start = dt.date(2026, 12, 1)
    found = {(r["item_name"], r["day"]): r["forecast"] for r in forecast.dish_demand_forecast(history, start).collect()}
    units = {(r["item_name"], r["day"]): r["units"] for r in forecast.daily_demand(history, dt.date(2027, 1, 1)).collect()}
    assert len(found) == 28 * len({name for name, day in units if day < start}) and min(found.values()) >= 0
    error = sum((f - units.get(key, 0)) ** 2 for key, f in found.items())
    naive = sum((units.get((name, day - dt.timedelta(days=7 * ((day - start).days // 7 + 1))), 0) - units.get((name, day), 0)) ** 2
                for name, day in found)
    assert error < 0.8 * naive
    earlier = history.where(F.col("day") < F.lit(start))
    assert {(r["item_name"], r["day"]): r["forecast"] for r in forecast.dish_demand_forecast(earlier, start).collect()} == \
        pytest.approx(found)


def test_forecast_of_a_steady_dish(spark):
    # Two plates every Saturday for 40 weeks, and a dish first sold on the last day.
    start = dt.date(2026, 12, 1)
    saturdays = [dt.date(2026, 11, 28) - dt.timedelta(days=7 * i) for i in range(40)]
    docs = docs_frame(spark, [order(str(d), "Pie", "Pie", date=f"{d} 12:00:00") for d in saturdays]
                      + [order("x", "New", date="2026-11-30 12:00:00"), order("y", "Later", date="2026-12-02 12:00:00"),
                         order("z", "Undated", date=None)])
    found = forecast.dish_demand_forecast(lines.order_lines(docs, CLOCK), start, 7).collect()
    pie = {r["day"].isoweekday(): r["forecast"] for r in found if r["item_name"] == "Pie"}
    assert {r["item_name"] for r in found} == {"Pie", "New"} and len(found) == 14
    assert pie[6] == pytest.approx(2, rel=0.05) and max(pie[d] for d in (2, 3, 4, 5, 7)) == 0


def test_repeat_customers(spark):
    docs = docs_frame(spark, [
        order("1", "Tea", user="Ann", date="2025-12-30 10:00:00"), order("2", "Tea", user=" ANN ", date="2026-01-02 10:00:00", total=30),
        order("2", "Tea", user="Bob", date="2026-01-03 10:00:00", total=30), order("3", "Tea", user="guest", date="2026-01-04 10:00:00", total=60),
        order("4", "Tea", user="bob", date="2026-02-04 10:00:00"), order("5", "Tea", user="Guest ", date="2026-02-04 10:00:00", total=-10)])
    found = [tuple(r) for r in customers.repeat_customers(lines.order_lines(docs, CLOCK)).orderBy("year", "month").collect()]
    assert [(y, m, n, o, int(r), s) for y, m, n, o, r, s in found] == [
        (2025, 12, 0, 0, 0, 0.0), (2026, 1, 1, 1, 30, 33.33), (2026, 2, 1, 1, 10, 0.0)]


def test_payment_mode_trend(spark):
    docs = docs_frame(spark, [
        order("1", "Tea", "Bun", total=30), order("1", "Tea", total=30), order("1", "Tea", total=30, pay="UPI"),
        order("2", "Tea", total=60, pay=None), order("3", "Tea", total=7, date="2025-12-29 10:00:00")])
    found = sales.payment_mode_trend(lines.order_lines(docs, CLOCK)).collect()
    assert sorted((*r[:4], int(r[4]), r[5]) for r in found) == [
        (2026, 1, "Cash", 1, 7, 100.0), (2026, 9, "Cash", 2, 90, 75.0), (2026, 9, "UPI", 1, 30, 25.0)]
