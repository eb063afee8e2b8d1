"""Single measures of the reports, as standalone operators.

The report plans (``tiffin.plans.reports``) compute all of these in one
scan; these functions give each measure on its own, for users composing
their own reports, and offer two opt-in alternatives to the default
rules:

* ``grain="order"`` counts an order once per grouping key instead of once
  per line when summing ``order_total`` by period, hour or weekday (the
  default ``grain="line"`` counts a five-line order five times);
* ``match_year=True`` compares whole ISO weeks (year included) instead of
  week numbers pooled over all years.

Each result is a one-row DataFrame unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.dates import as_of_datetime, iso_date_text, ntz_literal
from tiffin.functions.numbers import round_even
from tiffin.operators.lines import calendar_columns, current_iso_week
from tiffin.operators.sales import ORDER_KEY, best_by, item_sales, week_start

GRAINS = ("line", "order")



def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, round_even(num * 100 / den)).otherwise(F.lit(0.0))


def _sales_by(lines: DataFrame, key: str, grain: str) -> DataFrame:
    """Sum of order_total per key: per line, or once per (key, bill_no, order_total)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    rows = lines.select(key, *ORDER_KEY)
    if grain == "order":
        rows = rows.distinct()
    return rows.groupBy(key).agg(F.sum("order_total").alias("sales"))


def apply_line_defaults(lines: DataFrame) -> DataFrame:
    """Fill missing line values with the line table's defaults (idempotent)."""
    zero = F.lit(0).cast("decimal(18,4)")
    fills = {"bill_no": F.lit(""), "table_no": F.lit(""), "customer": F.lit("Guest"),
             "item_name": F.lit(""), "item_price": zero, "quantity": F.lit(1), "item_total": zero,
             "order_total": zero, "payment_mode": F.lit("Cash")}
    return lines.select(*[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c)
                          for c in lines.columns])


def add_calendar_columns(lines: DataFrame, date: str = "date") -> DataFrame:
    """Add day, hour, day_of_week, ISO week_number, month and year from a date column."""
    return lines.select("*", *calendar_columns(F.col(date)))


def order_kpis(lines: DataFrame) -> DataFrame:
    """total_orders, total_revenue and average_order_value over distinct orders."""
    orders = lines.select(*ORDER_KEY).distinct()
    zero = F.lit(0).cast("decimal(28,4)")
    return orders.agg(F.count(F.lit(1)).alias("total_orders"),
                      F.coalesce(F.sum("order_total"), zero).alias("_rev")).select(
        "total_orders", round_even(F.col("_rev")).alias("total_revenue"),
        F.when(F.col("total_orders") > 0, round_even(F.col("_rev") / F.col("total_orders")))
        .otherwise(F.lit(0.0)).alias("average_order_value"))


def item_kpis(lines: DataFrame) -> DataFrame:
    """total_items_sold and exact unique_items over all lines."""
    return lines.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_items_sold"),
                     F.count_distinct("item_name").alias("unique_items"))


def top_item(lines: DataFrame) -> DataFrame:
    """The highest-revenue item and its revenue as a percentage of order revenue."""
    items = item_sales(lines)
    top = items.agg(best_by("item_name", "revenue").alias("top_item"),
                    F.max("revenue").alias("_top"))
    revenue = lines.select(*ORDER_KEY).distinct().agg(F.sum("order_total").alias("_rev"))
    return top.crossJoin(F.broadcast(revenue)).select(
        "top_item", F.when(F.col("top_item").isNotNull(), _pct(F.col("_top"), F.col("_rev")))
        .alias("top_item_revenue"))


def rolling_revenue_growth(lines: DataFrame, as_of, grain: str = "line") -> DataFrame:
    """Revenue of the last seven days (no upper bound) and its growth over the seven before."""
    clock = as_of_datetime(as_of)
    week_ago, fortnight_ago = ntz_literal(clock - dt.timedelta(days=7)), ntz_literal(clock - dt.timedelta(days=14))
    period = (F.when(F.col("date") >= week_ago, F.lit("current"))
              .when(F.col("date") >= fortnight_ago, F.lit("previous")))
    sums = _sales_by(lines.withColumn("period", period).filter(F.col("period").isNotNull()),
                     "period", grain)
    zero = F.lit(0).cast("decimal(28,4)")
    totals = sums.agg(F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("sales"))), zero)
                      .alias("_cur"),
                      F.coalesce(F.sum(F.when(F.col("period") == "previous", F.col("sales"))), zero)
                      .alias("_prev"))
    return totals.select(round_even(F.col("_cur")).alias("current_week_revenue"),
                         round_even(F.col("_prev")).alias("previous_week_revenue"),
                         _pct(F.col("_cur") - F.col("_prev"), F.col("_prev")).alias("revenue_growth"))


def peak_hour(lines: DataFrame, grain: str = "line", midnight_as_null: bool = True) -> DataFrame:
    """The hour with the highest sales (ties to the smaller hour); the summary reports
    hour 0 as null."""
    best = _sales_by(lines, "hour", grain).agg(best_by("hour", "sales").alias("peak_hour"))
    if midnight_as_null:
        best = best.select(F.nullif(F.col("peak_hour"), F.lit(0)).alias("peak_hour"))
    return best


def data_range(lines: DataFrame) -> DataFrame:
    """First and last day as yyyy-MM-dd, and whole elapsed days plus one."""
    span = lines.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    return span.select(F.when(F.col("_first").isNotNull(), F.struct(
        iso_date_text(F.col("_first")).alias("start"),
        iso_date_text(F.col("_last")).alias("end"),
        (F.timestamp_diff("DAY", F.col("_first"), F.col("_last")) + 1).cast("int").alias("days"),
    )).alias("data_range"))


def label_weeks(lines: DataFrame, as_of, match_year: bool = False) -> DataFrame:
    """Adds ``period``: 'current' or 'previous' for the reporting ISO week and the one
    before, null otherwise.

    By default only week numbers are compared (the same week of every year
    is pooled, and week 1 is preceded by 52); ``match_year=True`` compares
    whole weeks by their Monday.
    """
    if not match_year:
        current, previous = current_iso_week(as_of)
        wk = F.col("week_number")
        return lines.withColumn("period", F.when(wk == current, F.lit("current"))
                                .when(wk == previous, F.lit("previous")))
    clock = as_of_datetime(as_of)
    monday = clock.date() - dt.timedelta(days=clock.weekday())
    ws = week_start(F.col("date"))
    return lines.withColumn("period", F.when(ws == F.lit(monday), F.lit("current"))
                            .when(ws == F.lit(monday - dt.timedelta(days=7)), F.lit("previous")))


def week_lines(lines: DataFrame, as_of, match_year: bool = False) -> DataFrame:
    """Lines of the reporting ISO week and the one before, labelled by ``period``.

    The filter is stated on ``week_number`` (or the week's Monday), so on a
    line table partitioned by week it prunes partitions.
    """
    if not match_year:
        current, previous = current_iso_week(as_of)
        lines = lines.filter(F.col("week_number").isin(current, previous))
    else:
        clock = as_of_datetime(as_of)
        monday = clock.date() - dt.timedelta(days=clock.weekday())
        lines = lines.filter(week_start(F.col("date")).isin(F.lit(monday),
                                                            F.lit(monday - dt.timedelta(days=7))))
    return label_weeks(lines, as_of, match_year)


def weekly_revenue_growth(lines: DataFrame, as_of, match_year: bool = False) -> DataFrame:
    """Order revenue of the reporting week and the week before, and growth."""
    weeks = week_lines(lines, as_of, match_year).select("period", *ORDER_KEY).distinct()
    zero = F.lit(0).cast("decimal(28,4)")
    totals = weeks.agg(
        F.coalesce(F.sum(F.when(F.col("period") == "current", F.col("order_total"))), zero).alias("_cur"),
        F.coalesce(F.sum(F.when(F.col("period") == "previous", F.col("order_total"))), zero).alias("_prev"))
    return totals.select(round_even(F.col("_cur")).alias("current_week_revenue"),
                         round_even(F.col("_prev")).alias("previous_week_revenue"),
                         _pct(F.col("_cur") - F.col("_prev"), F.col("_prev")).alias("growth_percent"))


def _current(lines: DataFrame, as_of, match_year: bool) -> DataFrame:
    return week_lines(lines, as_of, match_year).filter(F.col("period") == "current")


def weekly_best_day(lines: DataFrame, as_of, grain: str = "line", match_year: bool = False) -> DataFrame:
    """The reporting week's weekday with the highest sales; null for an empty week."""
    return _sales_by(_current(lines, as_of, match_year), "day_of_week", grain).agg(
        best_by("day_of_week", "sales").alias("best_day"))


def weekly_peak_hour(lines: DataFrame, as_of, grain: str = "line", match_year: bool = False) -> DataFrame:
    """The reporting week's hour with the highest sales (hour 0 kept); null for an empty week."""
    return _sales_by(_current(lines, as_of, match_year), "hour", grain).agg(
        best_by("hour", "sales").alias("peak_hour"))


def weekly_top_items(lines: DataFrame, as_of, k: int = 5, match_year: bool = False) -> DataFrame:
    """The reporting week's k best items by revenue, one row each, ranked (bounded top-k)."""
    top = (item_sales(_current(lines, as_of, match_year))
           .orderBy(F.desc("revenue"), F.asc("item_name")).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("revenue"), F.asc("item_name"))))
    return ranked.select("rank", F.col("item_name").alias("name"), "quantity",
                         round_even(F.col("revenue")).alias("revenue"))
