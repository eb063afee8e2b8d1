"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its k smallest values.
Inverted lists of retained values propose pairs, the sketch of a pair's union estimates
their similarity, and the full shingle sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.words import SHINGLE_WORDS, mix, shingle_sets, text_slices
from tiffin.session import materialize

SKETCH_SIZE = 128
#: Standard deviations below the expected overlap of two linked documents' sketches that still count.
MARGIN = 5.3

#: A sketch size that every set fits.
WHOLE = 1 << 40

#: Bytes of text whose words are held in memory together.
TOGETHER_BYTES = 1 << 22

SKETCH = "n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>"


def sketch_columns(sets: list[np.ndarray], size: int = SKETCH_SIZE) -> dict[str, pa.Array]:
    """Each shingle set's size, its 128-bit fingerprint and its sketch, as columns."""
    counts = np.array([len(s) for s in sets], np.int64)
    values, filled = np.concatenate([*sets, np.zeros(0, np.int64)]).view(np.uint64), counts > 0
    starts = (np.cumsum(counts) - counts)[filled]
    prints = np.zeros((2, len(sets)), np.uint64)
    if len(values):
        for i, other in enumerate((0, 0x9E3779B97F4A7C15)):
            prints[i, filled] = np.add.reduceat(mix(values ^ np.uint64(other)), starts)
    ends = np.concatenate([[0], np.cumsum(np.minimum(counts, size))])
    kept = np.concatenate([*(s[:size] for s in sets), np.zeros(0, np.int64)])
    return {"n_shingles": pa.array(counts), "set_a": pa.array(prints[0].view(np.int64)), "set_b": pa.array(prints[1].view(np.int64)),
            "sketch": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(kept, pa.int64()))}


def sketch_documents(documents: DataFrame, width: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """Each document's shingle count, a 128-bit fingerprint of its shingle set, and its sketch."""

    def sketch(batches):
        for batch in batches:
            for part in text_slices(batch, 1, TOGETHER_BYTES):
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column(0)} | sketch_columns(shingle_sets(part.column(1), width), size))

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, f"doc_id bigint, {SKETCH}")


def _least_shared(n: Column, other_n: Column, similarity: float, size: int) -> Column:
    """The fewest retained values that two linked documents with ``n`` and ``other_n`` shingles share.

    The sketch of the larger one is a random draw from its shingles, without replacement,
    so the spread shrinks to nothing when the sketch holds the whole set.
    """
    larger = F.greatest(n, other_n)
    part = (n + other_n) * similarity / (1 + similarity) / larger
    drawn = F.least(larger, F.lit(size))
    spread = F.sqrt(drawn * part * (1 - part) * (larger - drawn) / larger)
    return F.ceil(drawn * part - MARGIN * spread - 1e-6)


def _whole_sets(texts: DataFrame, width: int) -> DataFrame:
    """Every shingle of every text (id, text), as rows id, n (the set's size), value."""

    def explode(batches):
        for batch in batches:
            for id_, values in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(values), id_)), pa.array(np.full(len(values), len(values))), pa.array(values)],
                    names=["id", "n", "value"])

    return texts.select("id", "text").mapInArrow(explode, "id bigint, n bigint, value bigint")


def _rare_values(values: DataFrame, similarity: float, size: int) -> DataFrame:
    """The inverted lists (value, id, n, left, centre): each class under its rarest retained values.

    ``values`` has the ``size`` smallest values of every class, as rows id, n, value.

    Two linked classes share a certain number of retained values at least, so when both
    leave out fewer than that many of their most common ones, they still meet in some list.
    A passage that many documents share therefore proposes no pairs of otherwise different
    documents. ``left`` counts the class's values, from this one to its most common one,
    that others hold too; ``centre`` is high for a class made of what many others hold.
    """
    common = values.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    kept = F.least("n", F.lit(size))
    whole = F.col("n") / similarity
    spread = F.sqrt(size * similarity * (1 - similarity) * F.greatest(whole - size, F.lit(0)) / whole)
    need = F.greatest(F.ceil(kept * similarity - MARGIN * spread - 1e-6), F.lit(1))
    # Few values are common, so they fit a hash table, and the many others need no sorting.
    lists = (values.join(common.hint("shuffle_hash"), "value").groupBy("id", "n")
             .agg(F.sort_array(F.collect_list(F.struct("held_by", "value"))).alias("held"),
                  F.sum(F.log("held_by")).alias("centre"))
             .withColumn("centre", F.col("centre") / kept)
             .withColumn("take", F.greatest(F.size("held") - need + 1, F.lit(0)).cast("int"))
             .select("id", "n", "centre", F.size("held").alias("all"), F.posexplode(F.expr("slice(held, 1, take)")).alias("at", "held")))
    return lists.select("held.value", "id", "n", (F.col("all") - F.col("at")).alias("left"), "centre")


def _may_link(similarity: float, size: int) -> Column:
    """Whether two members of a list can be linked if its value is the rarest that they share."""
    similar_size = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n")
    return similar_size & (F.least("left", "other_left") >= _least_shared(F.col("n"), F.col("other_n"), similarity, size))


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float, size: int) -> DataFrame:
    """Pairs whose union sketch holds enough values of both."""
    one, other = (classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
                  for x in "ab")
    both = pairs.join(one, "a").join(other, "b").select(
        "a", "b", F.least("n_a", "n_b").alias("n"), F.array_intersect("sketch_a", "sketch_b").alias("shared"),
        F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size).alias("union"))
    shared = F.size(F.array_intersect("shared", "union"))
    # The union of two linked documents has at most this many shingles.
    whole = F.col("n") / similarity
    spread = F.sqrt(size * similarity * (1 - similarity) * F.greatest(whole - size, F.lit(0)) / whole)
    return both.where(shared >= F.size("union") * similarity - MARGIN * spread - 1e-6).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)

    def confirm(batches):
        for batch in batches:
            ones, others = (shingle_sets(batch.column(i), width) for i in (2, 3))
            keep = []
            for one, other in zip(ones, others):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)],
                                             names=["a", "b"])

    one, other = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(confirm, "a bigint, b bigint")


def _mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose members are in several groups, with each member's group."""
    members = lists.select("value", "id", "n", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "value", "id", "n", "left", F.coalesce("component", "id").alias("group"))
    shares = members.groupBy("value", "group").agg(F.count("*").alias("members"))
    largest = shares.groupBy("value").agg(F.max(F.struct("members", "group")).alias("top"), F.count("*").alias("groups"))
    return members.join(largest.where("groups > 1"), "value").select(
        "value", "id", "n", "left", "group", (F.col("top.group") == F.col("group")).alias("in_largest"))


def _across(lists: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes from different groups that may be linked, from lists of whole sets."""
    rest = lists.where("not in_largest").select(
        F.col("value").alias("other_value"), F.col("id").alias("other"), F.col("n").alias("other_n"),
        F.col("left").alias("other_left"), F.col("group").alias("other_group"))
    return (lists.join(rest, (F.col("value") == F.col("other_value")) & (F.col("group") != F.col("other_group"))
                       & _may_link(similarity, WHOLE) & (F.col("in_largest") | (F.col("id") < F.col("other"))))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def near_duplicates(documents: DataFrame, similarity: float = 0.75, width: int = SHINGLE_WORDS,
                    size: int = SKETCH_SIZE) -> DataFrame:
    """Group documents linked by near-identical text.

    ``documents`` has doc_id (unique) and text; other columns are ignored. Two documents
    are linked when the Jaccard similarity of their shingle sets is at least
    ``similarity``. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (doc_id = component_id). Documents without words
    (null, empty or blank text) are linked with nothing; an empty table gives no rows.
    """
    sketches = materialize(sketch_documents(documents, width, size), "sketches")
    return (join_groups(sketches, documents, similarity, width, size)
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def join_groups(sketches: DataFrame, documents: DataFrame, similarity: float = 0.75, width: int = SHINGLE_WORDS,
                size: int = SKETCH_SIZE) -> DataFrame:
    """The stored ``sketches`` of ``documents``, with component_id in place of the sketch; other columns stay.

    Rows that share a doc_id must share their text.

    Documents with equal shingle sets count as one class throughout. Each class is first
    compared with the most central leader of its inverted lists, and with their other
    leaders if that does not link it; only what is still in different components of a list
    is then compared member by member. No group of
    documents is ever expanded into all its pairs for the sake of copies.
    """
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")),
        "classes")
    lists = materialize(
        _rare_values(classes.select("id", "n", F.explode("sketch").alias("value")), similarity, size), "rare_values")
    leaders = lists.groupBy("value").agg(
        F.max(F.struct("centre", "id", "n", "left")).alias("leader"), F.count("*").alias("members"))
    lists = materialize(
        lists.join(leaders.where("members > 1"), "value")
        .select("value", "id", "n", "left", "leader.centre", F.col("leader.id").alias("other"),
                F.col("leader.n").alias("other_n"), F.col("leader.left").alias("other_left")), "lists")
    texts = materialize(
        documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
        .join(lists.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _confirmed(_likely(pairs, classes, similarity, size), texts, similarity, width)

    # Most classes are linked to the most central leader of their lists; only the others go on to further ones.
    led = materialize(
        lists.where((F.col("id") != F.col("other")) & _may_link(similarity, size))
        .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("centre", "other")), asc=False).alias("leaders")), "leaders")
    first = materialize(confirmed(led.select(F.col("leaders")[0]["other"].alias("a"), F.col("id").alias("b"))), "edges")
    others = (led.join(first.select(F.col("b").alias("id")), "id", "left_anti")
              .select(F.explode(F.expr("slice(leaders, 2, size(leaders))")).alias("leader"), F.col("id").alias("b")))
    edges = first.union(materialize(confirmed(others.select(F.col("leader.other").alias("a"), "b")), "edges"))
    groups = materialize(connected_components(edges), "groups")

    # What lies in different components of a list is compared by whole sets, which leave few pairs in doubt.
    apart = _mixed_lists(lists, groups).select("id").distinct()
    whole = materialize(_rare_values(_whole_sets(texts.join(apart, "id", "left_semi"), width), similarity, WHOLE), "whole_sets")
    across = _across(materialize(_mixed_lists(whole, groups), "mixed_lists"), similarity)
    edges = edges.union(materialize(confirmed(across), "edges"))
    groups = connected_components(edges)

    of_class = classes.select("set_a", "set_b", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("of_class"))
    component = F.when(F.col("n_shingles") > 0, F.col("of_class")).otherwise(F.col("doc_id"))
    return (sketches.drop("sketch").join(of_class, ["set_a", "set_b"], "left")
            .withColumn("component_id", component).drop("set_a", "set_b", "of_class"))
