"""Account counters refreshed from the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import strip_space
from tiffin.schemas import ACCOUNTS


def _with_totals(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts joined to their order figures, matched by name with case ignored.

    Lines are reduced to one row per (customer, order) and then one row per
    customer before meeting the accounts, so the join has one row per name
    on the order side; 'Guest' lines match only an account named guest.
    """
    key = F.lower(strip_space(F.col("customer")))
    per_customer = (lines.groupBy(key.alias("_key"), "bill_no", "order_total")
                    .agg(F.max("date").alias("_last"))
                    .groupBy("_key").agg(F.count(F.lit(1)).alias("_orders"),
                                         F.sum("order_total").alias("_spent"),
                                         F.max("_last").alias("last_order")))
    return (accounts.withColumn("_key", F.lower(F.col("username")))
            .join(per_customer, "_key", "left")
            .withColumn("_orders", F.coalesce(F.col("_orders"), F.lit(0)).cast(ACCOUNTS["orderCount"].dataType))
            .withColumn("_spent", F.coalesce(F.col("_spent"), F.lit(0)).cast(ACCOUNTS["totalSpent"].dataType)))


def account_order_totals(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Order count, total spend and last order of every account."""
    return _with_totals(accounts, lines).select(
        "id", "username", F.col("_orders").alias("orderCount"),
        F.col("_spent").alias("totalSpent"), "last_order")


def refreshed_accounts(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """The accounts table with orderCount and totalSpent refreshed; no rows added."""
    merged = _with_totals(accounts, lines)
    return merged.select(*[
        F.col("_orders").alias(f.name) if f.name == "orderCount"
        else F.col("_spent").alias(f.name) if f.name == "totalSpent"
        else F.col(f.name)
        for f in ACCOUNTS.fields])
