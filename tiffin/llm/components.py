"""Connected components of an undirected graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tiffin.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns a, b).

    The component is the smallest node reachable. Every round first hooks each node's
    larger neighbours, then its smaller ones, onto the smallest node next to it, until
    all links are stars around their smallest node; the number of rounds grows with the
    logarithm of the longest path. Links stay rows of a table throughout, and each round
    is written once, so that a lost executor repeats one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = materialize(edges.where("a != b").select(high.alias("u"), low.alias("v")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.union(least.select("u", "m")).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
