"""Guest retention: which customers come back, and what they bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.numbers import round_even
from tiffin.functions.text import strip_space
from tiffin.operators.sales import ORDER_KEY
from tiffin.schemas import MONEY_SUM
from tiffin.session import materialize

#: Names that orders without a known customer carry.
UNNAMED = ("", "guest")


def repeat_customers(lines: DataFrame) -> DataFrame:
    """Per month: customers who had ordered in an earlier month, their orders and revenue share.

    Customers are told apart by name without edge space or letter case. Each one's first month
    is a grouped minimum joined back, so no task sees a customer's whole history. Orders
    without a name, often the most common one, take no part in that join.
    """
    customer = F.lower(strip_space(F.col("customer")))
    orders = materialize(
        lines.select("year", "month", F.when(~customer.isin(*UNNAMED), customer).alias("name"), *ORDER_KEY).distinct(),
        "customer_orders")
    named = orders.filter(F.col("name").isNotNull())
    month = F.struct("year", "month")
    first = named.groupBy("name").agg(F.min(month).alias("first"))
    back = named.join(first, "name").filter(month > F.col("first"))
    people = back.select("year", "month", "name").distinct().groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("repeat_customers"))
    theirs = back.select("year", "month", *ORDER_KEY).distinct().groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
    every = orders.select("year", "month", *ORDER_KEY).distinct().groupBy("year", "month").agg(
        F.sum("order_total").alias("month_revenue"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM)
    return every.join(people, ["year", "month"], "left").join(theirs, ["year", "month"], "left").select(
        "year", "month", F.coalesce("repeat_customers", F.lit(0)).alias("repeat_customers"),
        F.coalesce("orders", F.lit(0)).alias("orders"), revenue.alias("revenue"),
        F.when(F.col("month_revenue") > 0, round_even(revenue * 100 / F.col("month_revenue")))
        .otherwise(F.lit(0.0)).alias("revenue_share"))
