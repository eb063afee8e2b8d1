"""Sales measures over the line table.

Two grains sit side by side, as in the reports: *per line* sums add an
order's total once for every line it has, while *order* measures count
distinct ``(bill_no, order_total)`` pairs.  Order measures are computed as
two stacked aggregates — first by the grouping key plus the order pair
(which removes repeats inside each partition before any shuffle), then by
the grouping key — so a hot bill number or table never lands whole in one
task.  Money is summed exactly in decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.numbers import round_even

ORDER_KEY = ["bill_no", "order_total"]


def iso_year(date: Column) -> Column:
    """ISO week-numbering year of a date or timestamp."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def week_start(date: Column) -> Column:
    """Monday of the ISO week of a date or timestamp, as a DATE."""
    return F.date_trunc("week", date).cast("date")


def best_by(key: str, value: str) -> Column:
    """The key with the largest value; ties go to the smallest key."""
    return F.min_by(F.col(key), F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))


def worst_by(key: str, value: str) -> Column:
    """The key with the smallest value; ties go to the smallest key."""
    return F.min_by(F.col(key), F.struct(F.col(value).alias("v"), F.col(key).alias("k")))


def order_rollup(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, bill_no, order_total): the lines, items sold and line-weighted sales."""
    return lines.groupBy(*keys, *ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("qty"),
    )


def orders_by(lines: DataFrame, keys: list[str]) -> DataFrame:
    """orders, revenue, items_sold and lines per key, orders counted once."""
    return order_rollup(lines, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("revenue"),
        F.sum("qty").cast("long").alias("items_sold"),
        F.sum("n_lines").cast("long").alias("lines"),
    )


def distinct_orders(lines: DataFrame) -> DataFrame:
    """The orders as the reports count them: distinct (bill_no, order_total) pairs."""
    return lines.select(*ORDER_KEY).distinct()


def item_sales(lines: DataFrame) -> DataFrame:
    """Quantity and exact revenue per cleaned item name (repeats count again)."""
    return lines.groupBy("item_name").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("item_total").alias("revenue"),
    )


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Sum of order_total per hour of day, an order counted once per line."""
    return lines.groupBy("hour").agg(F.sum("order_total").alias("sales"))


def item_leaderboard(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top k items by revenue with quantity and share of the listed revenue.

    ``orderBy().limit(k)`` plans a top-k that keeps k rows per partition,
    so the ranking itself is bounded whatever the number of items.
    """
    top = item_sales(lines).orderBy(F.desc("revenue"), F.asc("item_name")).limit(k)
    listed = Window.partitionBy(F.lit(0))
    ranked = Window.partitionBy(F.lit(0)).orderBy(F.desc("revenue"), F.asc("item_name"))
    listed_sum = F.sum("revenue").over(listed)
    return top.select(
        F.row_number().over(ranked).alias("rank"),
        "item_name", "quantity",
        round_even(F.col("revenue")).alias("revenue"),
        F.when(listed_sum > 0, round_even(F.col("revenue") * 100 / listed_sum, 1))
        .otherwise(F.lit(0.0)).alias("share"),
    )


def slow_hours(lines: DataFrame, k: int = 1) -> DataFrame:
    """The k hours with the lowest order revenue among hours that have lines."""
    per_hour = (lines.select("hour", *ORDER_KEY).distinct()
                .groupBy("hour").agg(F.sum("order_total").alias("revenue")))
    top = per_hour.orderBy(F.asc("revenue"), F.asc("hour")).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.asc("revenue"), F.asc("hour"))
    return top.select(F.row_number().over(w).alias("rank"), "hour",
                      round_even(F.col("revenue")).alias("revenue"))


def table_performance(lines: DataFrame) -> DataFrame:
    """Orders and revenue per table text, flagging the single best and worst table."""
    per_table = (lines.select("table_no", *ORDER_KEY).distinct()
                 .groupBy("table_no").agg(F.count(F.lit(1)).alias("orders"),
                                          F.sum("order_total").alias("revenue")))
    flags = per_table.agg(best_by("table_no", "revenue").alias("_best"),
                          worst_by("table_no", "revenue").alias("_worst"))
    return (per_table.crossJoin(F.broadcast(flags))
            .select("table_no", "orders", round_even(F.col("revenue")).alias("revenue"),
                    (F.col("table_no") == F.col("_best")).alias("is_best"),
                    (F.col("table_no") == F.col("_worst")).alias("is_worst")))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Orders, revenue, items sold and lines per calendar day."""
    return orders_by(lines, ["day"]).select("day", "orders", "revenue", "items_sold", "lines")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Orders, revenue, items sold and distinct items per calendar month."""
    orders = orders_by(lines, ["year", "month"])
    items = lines.groupBy("year", "month").agg(F.count_distinct("item_name").alias("unique_items"))
    return (orders.join(items, ["year", "month"])
            .select("year", "month", "orders", "revenue", "items_sold", "unique_items"))


def with_iso_week(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("iso_year", iso_year(F.col("date")))
            .withColumn("week", F.col("week_number")))


def weekly_item_sales(lines: DataFrame) -> DataFrame:
    """Quantity, revenue and in-week rank of every item in every ISO week."""
    per_item = with_iso_week(lines).groupBy("iso_year", "week", "item_name").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("item_total").alias("revenue"),
    )
    w = Window.partitionBy("iso_year", "week").orderBy(F.desc("revenue"), F.asc("item_name"))
    return per_item.withColumn("rank", F.row_number().over(w))


def weekday_hour_sales(lines: DataFrame) -> DataFrame:
    """Weekday by hour grid: line-weighted sales, order revenue and orders."""
    cells = order_rollup(lines, ["day_of_week", "hour"])
    return cells.groupBy("day_of_week", "hour").agg(
        F.sum(F.col("order_total") * F.col("n_lines")).cast("decimal(28,4)").alias("line_sales"),
        F.sum("order_total").alias("order_revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def payment_mode_mix(lines: DataFrame) -> DataFrame:
    """Orders and revenue per payment mode text."""
    return (lines.select("payment_mode", *ORDER_KEY).distinct()
            .groupBy("payment_mode").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("order_total").alias("revenue")))


def payment_mode_trend(lines: DataFrame) -> DataFrame:
    """Orders and revenue per payment mode in every ISO week, and each mode's share of the week."""
    modes = (with_iso_week(lines).select("iso_year", "week", "payment_mode", *ORDER_KEY).distinct()
             .groupBy("iso_year", "week", "payment_mode")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")))
    week = F.sum("revenue").over(Window.partitionBy("iso_year", "week"))
    return modes.withColumn("revenue_share", F.when(week > 0, round_even(F.col("revenue") * 100 / week))
                            .otherwise(F.lit(0.0)))


def changed_weeks(old: DataFrame, new: DataFrame) -> DataFrame:
    """What new lines change in the reported weeks that they fall in.

    Per ISO week with new lines: their number, and the week's orders and revenue before and
    after. An order that old lines already hold adds nothing.
    """
    lines = old.withColumn("is_new", F.lit(0)).unionByName(new.withColumn("is_new", F.lit(1)))
    orders = with_iso_week(lines).groupBy("iso_year", "week", *ORDER_KEY).agg(
        F.min("is_new").alias("is_new"), F.sum("is_new").alias("new_lines"))
    before = F.col("is_new") == 0
    return orders.groupBy("iso_year", "week").agg(
        F.sum("new_lines").alias("new_lines"),
        F.count_if(before).alias("orders_before"), F.count(F.lit(1)).alias("orders_after"),
        F.coalesce(F.sum(F.when(before, F.col("order_total"))), F.lit(0)).cast("decimal(28,4)").alias("revenue_before"),
        F.sum("order_total").alias("revenue_after")).filter(F.col("new_lines") > 0)


def weekly_revenue_history(lines: DataFrame) -> DataFrame:
    """Revenue, orders and items of every ISO week, with growth over the week before.

    Weeks are keyed by their Monday, so the preceding week is found by an
    equi-join on ``monday - 7 days`` and years are never pooled.  The join
    is between two per-week aggregates, small enough for Spark's own
    size-checked broadcast.
    """
    weeks = orders_by(lines.withColumn("ws", week_start(F.col("date"))), ["ws"])
    prev = weeks.select(F.date_add("ws", 7).alias("ws"), F.col("revenue").alias("previous_revenue"))
    zero = F.lit(0).cast("decimal(28,4)")
    joined = weeks.join(prev, "ws", "left")
    previous = F.coalesce(F.col("previous_revenue"), zero)
    return joined.select(
        iso_year(F.col("ws")).alias("iso_year"),
        F.weekofyear("ws").alias("week"),
        "orders", "revenue", "items_sold",
        previous.alias("previous_revenue"),
        F.when(previous > 0, round_even((F.col("revenue") - previous) * 100 / previous))
        .otherwise(F.lit(0.0)).alias("growth_percent"),
    )


def table_turnover(lines: DataFrame) -> DataFrame:
    """Per table and day: orders (distinct bill and total), their revenue, lines, and the
    first and last order time — how often each table turns over."""
    per_order = lines.groupBy("table_no", "day", *ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    return per_order.groupBy("table_no", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("revenue"),
        F.sum("n_lines").cast("long").alias("lines"),
        F.min("_first").alias("first_order_at"),
        F.max("_last").alias("last_order_at"),
    )


def item_price_history(lines: DataFrame) -> DataFrame:
    """Per item and unit price: lines charged at it, first and last day, and how many
    other prices the item had — to audit menu price changes and mistyped prices."""
    prices = lines.groupBy("item_name", "item_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))
    counts = prices.groupBy("item_name").agg(F.count(F.lit(1)).alias("prices"))
    return prices.join(counts, "item_name").select(
        "item_name", "item_price", "lines", "first_day", "last_day",
        (F.col("prices") - 1).alias("other_prices"))
