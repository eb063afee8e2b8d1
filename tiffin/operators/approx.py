"""Approximate measures for very large histories: bounded error, bounded memory.

Distinct orders use one HyperLogLog sketch per day, merged for the whole
history; other distinct counts use ``approx_count_distinct``.  Top items by
revenue use weighted Misra–Gries summaries: each partition keeps at most
``ceil(1/epsilon)`` counters, summaries are merged by a grouped sum and
pruned once more, and every counter undercounts its item by at most
``epsilon`` times the total revenue.  Item totals are assumed
non-negative, as money taken is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.sales import iso_year
from tiffin.session import materialize

RSD = 0.01
#: Registers of a day's order sketch, as a power of two: a standard error of 1.04 / 2^6.
ORDER_SKETCH_BITS = 12


def approx_order_count(lines: DataFrame, bits: int = ORDER_SKETCH_BITS) -> DataFrame:
    """Estimated distinct orders per day, and over the whole history on every row.

    The lines are read once, into one sketch per day; the total comes from the merged sketches.
    """
    order = F.xxhash64("bill_no", "order_total")
    days = materialize(lines.groupBy("day").agg(F.hll_sketch_agg(order, bits).alias("sketch")), "order_sketches")
    total = days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("total_estimate"))
    return days.crossJoin(F.broadcast(total)).select(
        "day", F.hll_sketch_estimate("sketch").alias("orders_estimate"), "total_estimate")


def approx_unique_items(lines: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct item names per ISO week."""
    return (lines.groupBy(iso_year(F.col("date")).alias("iso_year"),
                          F.col("week_number").alias("week"))
            .agg(F.approx_count_distinct("item_name", rsd).cast("long")
                 .alias("unique_items_estimate")))


SUMMARY = T.StructType([
    T.StructField("item_name", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])


def _prune(weights: pd.Series, capacity: int) -> pd.Series:
    """Misra–Gries step: subtract the (capacity+1)-th largest weight, keep the positive."""
    if len(weights) <= capacity:
        return weights
    cut = weights.nlargest(capacity + 1).iloc[-1]
    kept = weights[weights > cut] - cut
    return kept


def _summarise(capacity: int):
    def run(batches):
        acc = pd.Series(dtype="float64")
        for pdf in batches:
            part = pdf.groupby("item_name", dropna=False)["item_total"].sum().astype("float64")
            acc = _prune(acc.add(part, fill_value=0.0), capacity)
        yield pd.DataFrame({"item_name": acc.index.astype(object), "weight": acc.values})
    return run


def approx_top_items(lines: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """Top k items by estimated revenue, each estimate within epsilon of total revenue."""
    capacity = max(k, math.ceil(1.0 / epsilon))
    partial = (lines.select("item_name", F.col("item_total").cast("double").alias("item_total"))
               .mapInPandas(_summarise(capacity), SUMMARY))
    merged = partial.groupBy("item_name").agg(F.sum("weight").alias("weight"))
    cut = (merged.orderBy(F.desc("weight")).limit(capacity + 1)
           .agg(F.count(F.lit(1)).alias("n"), F.min("weight").alias("w")))
    threshold = F.when(F.col("n") > capacity, F.col("w")).otherwise(F.lit(0.0))
    pruned = (merged.crossJoin(F.broadcast(cut))
              .select("item_name", (F.col("weight") - threshold).alias("estimate"))
              .filter(F.col("estimate") > 0))
    top = pruned.orderBy(F.desc("estimate"), F.asc("item_name")).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("estimate"), F.asc("item_name"))
    return top.select(F.row_number().over(w).alias("rank"), "item_name",
                      F.col("estimate").alias("revenue_estimate"))
