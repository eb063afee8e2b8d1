"""Forecasts of how many units of each dish the kitchen needs on coming days.

A dish's forecast is its recent daily level times the weekday's usual share of a week. How far
back "recent" reaches is chosen for each dish by a backtest: every candidate window forecasts
the last days before the forecast from what was known before them, and the one with the least
squared error is used. Days without orders count as zero throughout. The errors follow from
sums over the days with orders, so the calendar is never filled in row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.session import materialize

#: Days of history that a dish's level may be taken from, all whole weeks.
WINDOWS = (14, 28, 56, 112, 224)
#: Days of history from which the weekday shares are taken.
WEEKDAY_DAYS = 224


def daily_demand(lines: DataFrame, before: dt.date) -> DataFrame:
    """Units per dish and day before a date; lines without a readable date or name are left out."""
    return (lines.filter(~F.col("date_imputed") & (F.col("item_name") != "") & (F.col("day") < F.lit(before)))
            .groupBy("item_name", "day").agg(F.sum("quantity").cast("double").alias("units")))


def _within(start: dt.date, days: int) -> Column:
    """Whether a day is one of the ``days`` days before ``start``."""
    return (F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(start - dt.timedelta(days=days)))


def _weekday_shares(demand: DataFrame, start: dt.date, name: str) -> DataFrame:
    """One row: each weekday's units beside an average day's, Sunday first; 1 without any history."""
    held = F.when(_within(start, WEEKDAY_DAYS), F.col("units"))
    sums = [F.coalesce(F.sum(F.when(F.dayofweek("day") == d, held)), F.lit(0.0)) for d in range(1, 8)]
    whole = F.sum(held)
    return demand.agg(F.array(*[F.when(whole > 0, 7 * s / whole).otherwise(F.lit(1.0)) for s in sums]).alias(name))


def _level(start: dt.date, days: int) -> Column:
    """A dish's mean units a day over a window, or since its first day if that is later."""
    known = F.least(F.lit(days), F.greatest(F.date_diff(F.lit(start), F.min("day")), F.lit(1)))
    return F.greatest(F.coalesce(F.sum(F.when(_within(start, days), F.col("units"))), F.lit(0.0)) / known, F.lit(0.0))


def dish_demand_forecast(lines: DataFrame, first_day: dt.date, days: int = 28,
                         windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Expected units of every dish on each of ``days`` days from ``first_day`` on.

    Only lines dated before ``first_day`` are used. A dish that has any gets a row for each
    day. The backtest covers the same number of days just before the forecast.
    """
    demand = materialize(daily_demand(lines, first_day), "daily_demand")
    cut = first_day - dt.timedelta(days=days)
    shares = _weekday_shares(demand, first_day, "shares").crossJoin(_weekday_shares(demand, cut, "shares_before"))
    tested = F.when(_within(first_day, days), F.get("shares_before", F.dayofweek("day") - 1))
    # Squared error of a level L against units u with shares s: sum(u^2) - 2 L sum(u s) + L^2 sum(s^2).
    weekdays = [(cut + dt.timedelta(days=i)).isoweekday() % 7 for i in range(days)]
    squares = F.aggregate(F.array(*map(F.lit, weekdays)), F.lit(0.0),
                          lambda total, d: total + F.get(F.first("shares_before"), d) * F.get(F.first("shares_before"), d))
    levels = demand.crossJoin(F.broadcast(shares)).groupBy("item_name").agg(
        F.first("shares").alias("shares"), squares.alias("squares"),
        F.coalesce(F.sum(F.col("units") * tested), F.lit(0.0)).alias("match"),
        F.array(*[F.struct(_level(cut, w).alias("before"), F.lit(w).alias("window"), _level(first_day, w).alias("now"))
                  for w in windows]).alias("levels"))
    errors = F.transform("levels", lambda x: F.struct(
        (x["before"] * x["before"] * F.col("squares") - 2 * x["before"] * F.col("match")).alias("error"),
        x["window"].alias("window"), x["now"].alias("now")))
    best = levels.select("item_name", "shares", F.array_min(errors)["now"].alias("level"))
    calendar = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    return best.select("item_name", "level", "shares", F.explode(calendar).alias("day")).select(
        "item_name", "day", (F.col("level") * F.get("shares", F.dayofweek("day") - 1)).alias("forecast"))
