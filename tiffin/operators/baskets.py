"""Which dishes guests order together, and what to suggest for an open cart.

Pairs are made within each order, from its distinct dishes, so order lines are never joined
with each other. One pass counts orders per pair, per dish and in all; the dish counts are
then joined to the pairs, both small beside the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import clean_item_name
from tiffin.operators.lines import accepted_docs, dedupe_order_docs
from tiffin.session import materialize


def order_dishes(docs: DataFrame) -> DataFrame:
    """The distinct dishes of every order, in name order.

    An order is a distinct accepted document with at least one named item; exact repeats of a
    document count once, other documents of the same bill stay separate orders.
    """
    names = F.transform("items", lambda i: clean_item_name(i["name"]))
    dishes = F.array_sort(F.array_distinct(F.filter(names, lambda n: n != "")))
    return accepted_docs(dedupe_order_docs(docs)).select(dishes.alias("dishes")).filter(F.size("dishes") > 0)


def dish_pairs(docs: DataFrame) -> DataFrame:
    """Every pair of dishes found in one order: orders with both, with each, and in all.

    ``item_a`` comes before ``item_b`` in code-point order.
    """
    none = F.lit(None).cast("string")

    def pairs_of(dish, at):
        later = F.slice("dishes", at + 2, F.size("dishes"))
        return F.transform(later, lambda other: F.struct(dish.alias("item_a"), other.alias("item_b")))

    sets = F.concat(
        F.flatten(F.transform("dishes", pairs_of)),
        F.transform("dishes", lambda dish: F.struct(dish.alias("item_a"), none.alias("item_b"))),
        F.array(F.struct(none.alias("item_a"), none.alias("item_b"))))
    counted = materialize(
        order_dishes(docs).select(F.inline(sets)).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")),
        "dish_sets")
    alone = counted.filter(F.col("item_b").isNull() & F.col("item_a").isNotNull())
    of_a = alone.select("item_a", F.col("orders").alias("orders_a"))
    of_b = alone.select(F.col("item_a").alias("item_b"), F.col("orders").alias("orders_b"))
    every = counted.filter(F.col("item_a").isNull()).select(F.col("orders").alias("all_orders"))
    return (counted.filter(F.col("item_b").isNotNull()).join(of_a, "item_a").join(of_b, "item_b")
            .crossJoin(F.broadcast(every)))


def dishes_bought_together(docs: DataFrame) -> DataFrame:
    """How often each pair of dishes is ordered together, and how much more than chance.

    ``share_a`` is the percentage of item_a's orders that also contain item_b, ``share_b``
    the reverse; a ``lift`` above 1 means more often than if guests chose them separately.
    """
    orders, a, b = (F.col(c).cast("double") for c in ("orders", "orders_a", "orders_b"))
    return dish_pairs(docs).select(
        "item_a", "item_b", "orders", (orders * 100 / a).alias("share_a"), (orders * 100 / b).alias("share_b"),
        (orders * F.col("all_orders") / (a * b)).alias("lift"))


def cart_suggestions(state: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` further dishes for every open cart, those most ordered with what it holds.

    Only pairs ordered together more often than chance count, compared exactly. ``together``
    adds up a dish's orders with each of the cart's dishes; ties go to the smaller name.
    """
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("orders", "all_orders", "orders_a", "orders_b")}
    liked = dish_pairs(docs).filter(exact["orders"] * exact["all_orders"] > exact["orders_a"] * exact["orders_b"])
    either = liked.select(F.col("item_a").alias("held"), F.col("item_b").alias("item_name"), "orders").unionByName(
        liked.select(F.col("item_b").alias("held"), F.col("item_a").alias("item_name"), "orders"))
    held = state.select("cart_id", clean_item_name(F.col("name")).alias("held")).filter("held != ''").distinct()
    found = held.join(either, "held").groupBy("cart_id", "item_name").agg(F.sum("orders").alias("together"))
    new = found.join(held.withColumnRenamed("held", "item_name"), ["cart_id", "item_name"], "left_anti")
    best = Window.partitionBy("cart_id").orderBy(F.desc("together"), F.asc("item_name"))
    return (new.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("cart_id", "rank", "item_name", "together"))
