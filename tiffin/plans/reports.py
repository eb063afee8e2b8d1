"""The sales summary and weekly insights reports.

Each report needs several measures at different grains (per item, per
hour, per order, per weekday).  Rather than scanning the line table once
per measure, every report is one scan: a ``GROUPING SETS`` aggregate
computes all grains in one pass (Spark's Expand feeds one partial
aggregate, so repeats collapse before the shuffle), and a one-row global
aggregate over that result assembles the report.  The top-items list is a
bounded top-k over the same grouped result.  Where two consumers read
the grouped result (weekly reports), it is written once to the shared
checkpoint folder and read back, so the order history is scanned once.

Reports always have one row and one schema; ``message`` is set only when
there are no lines at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.dates import as_of_datetime, iso_date_text, ntz_literal
from tiffin.functions.numbers import round_even
from tiffin.operators import measures
from tiffin.operators.lines import current_iso_week
from tiffin.operators.sales import iso_year, week_start
from tiffin.schemas import SUMMARY_REPORT, WEEKLY_REPORT, TOP_ITEM
from tiffin.session import materialize

SUMMARY_EMPTY = "No data available for analytics"
WEEKLY_EMPTY = "No data available for weekly insights"



def stamp(as_of) -> str:
    """The report's ``last_updated`` text: the clock as yyyy-MM-ddTHH:mm:ss."""
    return as_of_datetime(as_of).strftime("%Y-%m-%dT%H:%M:%S")


def _ratio_pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, round_even(num * 100 / den)).otherwise(F.lit(0.0))


def _argmax(key: Column, value: Column, when: Column) -> Column:
    """Key with the largest value among rows where ``when``; ties to the smallest key."""
    return F.min_by(F.when(when, key), F.when(when, F.struct((-value).alias("v"), key.alias("k"))))


def summary_grains(lines: DataFrame, as_of) -> DataFrame:
    """The summary's per-item, per-hour and per-order sums, in one grouped pass.

    Also usable as a streaming aggregation: the grains are the state from
    which the summary is rebuilt after every micro-batch.
    """
    clock = as_of_datetime(as_of)
    week_ago, fortnight_ago = ntz_literal(clock - dt.timedelta(days=7)), ntz_literal(clock - dt.timedelta(days=14))
    date = F.col("date")
    base = lines.select(
        "item_name", "hour", "bill_no", "order_total", "quantity", "item_total", "date",
        F.when(date >= week_ago, F.col("order_total")).alias("cur"),
        F.when((date >= fortnight_ago) & (date < week_ago), F.col("order_total")).alias("prev"),
    )
    return base.groupingSets(
        [["item_name"], ["hour"], ["bill_no", "order_total"]],
        "item_name", "hour", "bill_no", "order_total",
    ).agg(
        F.grouping("item_name").alias("g_item"),
        F.grouping("hour").alias("g_hour"),
        F.grouping("bill_no").alias("g_order"),
        F.sum("quantity").alias("qty"),
        F.sum("item_total").alias("rev"),
        F.sum("order_total").alias("sales"),
        F.sum("cur").alias("cur"),
        F.sum("prev").alias("prev"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count(F.lit(1)).alias("n"),
    )


def sales_summary(lines: DataFrame, as_of, grain: str = "line") -> DataFrame:
    """The summary report: orders, revenue, items, top item, rolling week, peak hour, range.

    ``grain="order"`` counts each order once per period and hour in the
    rolling revenue and the peak hour, instead of once per line.
    """
    report = _summary_report(summary_grains(lines, as_of), as_of)
    if grain != "line":
        empty = F.col("_empty")
        rolling = measures.rolling_revenue_growth(lines, as_of, grain)
        peak = measures.peak_hour(lines, grain)
        report = (report.drop("current_week_revenue", "revenue_growth", "peak_hour")
                  .crossJoin(rolling.select("current_week_revenue", "revenue_growth"))
                  .crossJoin(peak)
                  .withColumn("current_week_revenue", F.when(~empty, F.col("current_week_revenue")))
                  .withColumn("revenue_growth", F.when(~empty, F.col("revenue_growth"))))
    return report.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_REPORT.fields])


def summary_from_grains(grains: DataFrame, as_of) -> DataFrame:
    """The summary report from its grains (see ``summary_grains``)."""
    report = _summary_report(grains, as_of)
    return report.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_REPORT.fields])


def _summary_report(grains: DataFrame, as_of) -> DataFrame:
    is_item, is_hour, is_order = (F.col("g_item") == 0), (F.col("g_hour") == 0), (F.col("g_order") == 0)
    totals = grains.agg(
        F.count_if(is_order).alias("total_orders"),
        F.sum(F.when(is_order, F.col("order_total"))).alias("revenue"),
        F.sum(F.when(is_item, F.col("qty"))).alias("items"),
        F.count_if(is_item).alias("unique_items"),
        _argmax(F.col("item_name"), F.col("rev"), is_item).alias("top_item"),
        F.max(F.when(is_item, F.col("rev"))).alias("top_rev"),
        F.sum(F.when(is_hour, F.col("cur"))).alias("cur"),
        F.sum(F.when(is_hour, F.col("prev"))).alias("prev"),
        _argmax(F.col("hour"), F.col("sales"), is_hour).alias("peak"),
        F.min(F.when(is_hour, F.col("first"))).alias("first"),
        F.max(F.when(is_hour, F.col("last"))).alias("last"),
        F.sum(F.when(is_hour, F.col("n"))).alias("n_lines"),
    )
    empty = F.coalesce(F.col("n_lines"), F.lit(0)) == 0
    totals = totals.withColumn("_empty", empty)
    empty = F.col("_empty")
    zero = F.lit(0).cast("decimal(28,4)")
    revenue = F.coalesce(F.col("revenue"), zero)
    cur, prev = F.coalesce(F.col("cur"), zero), F.coalesce(F.col("prev"), zero)

    def when_data(c: Column) -> Column:
        return F.when(~empty, c)

    report = totals.select(
        F.col("total_orders").cast("long").alias("total_orders"),
        round_even(revenue).alias("total_revenue"),
        F.when(F.col("total_orders") > 0, round_even(revenue / F.col("total_orders")))
        .otherwise(F.lit(0.0)).alias("average_order_value"),
        F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("total_items_sold"),
        F.col("unique_items").cast("long").alias("unique_items"),
        when_data(F.col("top_item")).alias("top_item"),
        when_data(_ratio_pct(F.col("top_rev"), revenue)).alias("top_item_revenue"),
        when_data(round_even(cur)).alias("current_week_revenue"),
        when_data(_ratio_pct(cur - prev, prev)).alias("revenue_growth"),
        F.nullif(F.col("peak"), F.lit(0)).alias("peak_hour"),
        F.lit(stamp(as_of)).alias("last_updated"),
        when_data(F.struct(
            iso_date_text(F.col("first")).alias("start"),
            iso_date_text(F.col("last")).alias("end"),
            (F.timestamp_diff("DAY", F.col("first"), F.col("last")) + 1).cast("int").alias("days"),
        )).alias("data_range"),
        F.when(empty, F.lit(SUMMARY_EMPTY)).alias("message"),
        empty,
    )
    return report


def _top_items(grains: DataFrame, is_item: Column, k: int, keys: list[str] | None = None) -> DataFrame:
    """The k items with the largest revenue (ties to the smaller name) as a sorted array."""
    items = grains.filter(is_item & (F.col("n_cur") > 0))
    entry = F.struct((-F.col("rev")).alias("o"), F.col("item_name").alias("name"),
                     F.col("qty").cast("long").alias("quantity"),
                     round_even(F.col("rev")).alias("revenue"))
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.desc("rev"), F.asc("item_name"))
        items = items.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
        grouped = items.groupBy(*keys)
    else:
        items = items.orderBy(F.desc("rev"), F.asc("item_name")).limit(k)
        grouped = items.groupBy()
    return grouped.agg(F.array_sort(F.collect_list(entry)).alias("_top")).select(
        *(keys or []),
        F.transform("_top", lambda e: F.struct(e["name"].alias("name"),
                                               e["quantity"].alias("quantity"),
                                               e["revenue"].alias("revenue"))).alias("top_items"))


def _week_aggs() -> list[Column]:
    return [
        F.grouping("bill_no").alias("g_order"),
        F.grouping("day_of_week").alias("g_day"),
        F.grouping("hour").alias("g_hour"),
        F.grouping("item_name").alias("g_item"),
        F.sum("cur_sales").alias("cur_sales"),
        F.count_if(F.col("is_cur")).alias("n_cur"),
        F.sum(F.when(F.col("is_cur"), F.col("quantity"))).alias("qty"),
        F.sum(F.when(F.col("is_cur"), F.col("item_total"))).alias("rev"),
    ]


def _week_grains(lines: DataFrame, keys: list[str], current: Column) -> DataFrame:
    """Order, weekday, hour and item grains of the weekly report in one pass."""
    base = lines.select(*keys, "item_name", "hour", "day_of_week", "bill_no", "order_total",
                        "quantity", "item_total", current.alias("is_cur"),
                        F.when(current, F.col("order_total")).alias("cur_sales"))
    cols = ["is_cur", "bill_no", "order_total", "day_of_week", "hour", "item_name"]
    return base.groupingSets(
        [[*keys, "is_cur", "bill_no", "order_total"], [*keys, "day_of_week"],
         [*keys, "hour"], [*keys, "item_name"]],
        *keys, *cols,
    ).agg(*_week_aggs())


def _week_measures(grains: DataFrame, keys: list[str]) -> DataFrame:
    is_order, is_day, is_hour = (F.col("g_order") == 0), (F.col("g_day") == 0), (F.col("g_hour") == 0)
    has_cur = F.col("n_cur") > 0
    return grains.groupBy(*keys).agg(
        F.sum(F.when(is_order & F.col("is_cur"), F.col("order_total"))).alias("cur_rev"),
        F.sum(F.when(is_order & ~F.col("is_cur"), F.col("order_total"))).alias("prev_rev"),
        _argmax(F.col("day_of_week"), F.col("cur_sales"), is_day & has_cur).alias("best_day"),
        _argmax(F.col("hour"), F.col("cur_sales"), is_hour & has_cur).alias("peak_hour"),
        F.sum(F.when(is_hour, F.col("n_cur"))).alias("n_cur"),
    )


def weekly_insights(lines: DataFrame, as_of, k: int = 5, grain: str = "line",
                    match_year: bool = False) -> DataFrame:
    """The weekly report: ISO-week revenue against the week before, best day, peak hour
    and top items.  Week numbers are compared without the year (week N of every year
    is pooled) unless ``match_year=True``; ``grain="order"`` counts each order once per weekday
    and hour for the best day and peak hour."""
    week_lines = measures.week_lines(lines, as_of, match_year)
    grains = materialize(_week_grains(week_lines, [], F.col("period") == "current"), "weekly_grains")
    week_measures = _week_measures(grains, [])
    if grain != "line":
        best = measures.weekly_best_day(lines, as_of, grain, match_year)
        peak = measures.weekly_peak_hour(lines, as_of, grain, match_year)
        week_measures = week_measures.drop("best_day", "peak_hour").crossJoin(best).crossJoin(peak)
    any_line = lines.select(F.lit(1).alias("one")).limit(1).groupBy().agg(
        F.count(F.lit(1)).alias("n_all"))
    return _weekly_report(week_measures, _top_items(grains, F.col("g_item") == 0, k), any_line, as_of)


def weekly_stream_grains(lines: DataFrame, as_of, match_year: bool = False) -> DataFrame:
    """The weekly report's grains over all lines, as a streaming aggregation's state.

    Lines outside the two reported weeks keep only their count (their keys
    are nulled, so they collapse into one group per grain), so the state
    holds the two weeks' orders, weekdays, hours and items plus a total.
    """
    labelled = measures.label_weeks(lines, as_of, match_year)
    in_week = F.col("period").isNotNull()
    current = F.col("period") == "current"
    keys = ["bill_no", "order_total", "day_of_week", "hour", "item_name"]
    base = labelled.select(
        F.when(in_week, current).alias("is_cur"),
        *[F.when(in_week, F.col(c)).alias(c) for c in keys],
        F.when(in_week & current, F.col("order_total")).alias("cur_sales"),
        "quantity", "item_total")
    return base.groupingSets(
        [["is_cur", "bill_no", "order_total"], ["day_of_week"], ["hour"], ["item_name"], []],
        "is_cur", *keys,
    ).agg(*_week_aggs(), F.count(F.lit(1)).alias("n"))


def weekly_from_grains(grains: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The weekly report from ``weekly_stream_grains``."""
    total = (F.col("g_order") == 1) & (F.col("g_day") == 1) & (F.col("g_hour") == 1) & \
        (F.col("g_item") == 1)
    any_line = grains.agg(F.coalesce(F.sum(F.when(total, F.col("n"))), F.lit(0)).alias("n_all"))
    week_measures = _week_measures(grains.filter(~total), [])
    return _weekly_report(week_measures, _top_items(grains, F.col("g_item") == 0, k), any_line, as_of)


def _weekly_report(week_measures: DataFrame, top: DataFrame, any_line: DataFrame, as_of) -> DataFrame:
    current = current_iso_week(as_of)[0]
    zero = F.lit(0).cast("decimal(28,4)")
    cur = F.coalesce(F.col("cur_rev"), zero)
    prev = F.coalesce(F.col("prev_rev"), zero)
    empty = F.col("n_all") == 0

    def when_data(c: Column) -> Column:
        return F.when(~empty, c)

    report = week_measures.crossJoin(top).crossJoin(any_line).select(
        when_data(F.lit(current)).alias("current_week"),
        when_data(round_even(cur)).alias("current_week_revenue"),
        when_data(round_even(prev)).alias("previous_week_revenue"),
        when_data(_ratio_pct(cur - prev, prev)).alias("growth_percent"),
        when_data(F.col("best_day")).alias("best_day"),
        when_data(F.col("peak_hour")).alias("peak_hour"),
        when_data(F.col("top_items")).alias("top_items"),
        F.lit(stamp(as_of)).alias("last_updated"),
        F.when(empty, F.lit(WEEKLY_EMPTY)).alias("message"),
    )
    return report.select(*[F.col(f.name).cast(f.dataType) for f in WEEKLY_REPORT.fields])


def weekly_insights_backfill(lines: DataFrame, k: int = 5) -> DataFrame:
    """The weekly report recomputed for every ISO week of history, years kept apart.

    Weeks are keyed by their Monday.  One grouped pass gives every week's
    measures; the previous week's revenue comes from an equi-join of the
    per-week result with itself shifted by seven days, so a week after a
    53-week year still finds week 53.
    """
    keyed = lines.withColumn("ws", week_start(F.col("date")))
    grains = materialize(_week_grains(keyed, ["ws"], F.lit(True)), "backfill_grains")
    per_week = _week_measures(grains, ["ws"]).drop("prev_rev")
    previous = per_week.select(F.date_add("ws", 7).alias("ws"), F.col("cur_rev").alias("prev_rev"))
    top = _top_items(grains, F.col("g_item") == 0, k, keys=["ws"])
    zero = F.lit(0).cast("decimal(28,4)")
    cur = F.coalesce(F.col("cur_rev"), zero)
    prev = F.coalesce(F.col("prev_rev"), zero)
    no_items = F.array().cast(T.ArrayType(TOP_ITEM))
    return (per_week.join(previous, "ws", "left").join(top, "ws", "left").select(
        iso_year(F.col("ws")).alias("iso_year"),
        F.weekofyear("ws").alias("week"),
        round_even(cur).alias("current_week_revenue"),
        round_even(prev).alias("previous_week_revenue"),
        _ratio_pct(cur - prev, prev).alias("growth_percent"),
        F.col("best_day"),
        F.col("peak_hour").cast("int").alias("peak_hour"),
        F.coalesce(F.col("top_items"), no_items).alias("top_items"),
    ))
