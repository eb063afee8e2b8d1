"""Toxicity scores from boosted trees over a few dense features of a text.

A lexicon of words and word beginnings is learned from labelled documents. Each text is
then described by how densely it uses that lexicon, how close those words stand to a
second-person pronoun, and its capitals, punctuation and disguised spellings. Gradient
boosted trees turn the features into a margin, and isotonic regression turns the margin
into a probability.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tiffin.session import materialize

#: The model is fitted on about this many labelled documents, chosen by a hash of their id.
FIT_DOCUMENTS = 20_000
LEXICON_ENTRIES = 20_000
#: Lengths of word beginnings that can stand in the lexicon for all words that start so.
BEGINNINGS = (4, 5, 6)
#: A lexicon entry occurs in this many toxic documents at least, and this many times as often as in clean ones.
LEAST_TOXIC, LEAST_LIFT = 3, 8
NEAR_WORDS = 5

SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer ti tú usted "
    "ustedes vosotros".split())
#: Digits and signs that often stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_DISGUISED = re.compile(r"(?=[^\W\d_]*[013457@$!][^\W\d_])(?=[013457@$!]*[^\W\d_])[\w@$!]+")
_WORD = re.compile(r"[^\W_]+")
_CAPITALS = string.ascii_uppercase.encode()
_SIGNS = string.punctuation.encode()
KNOWN_TOKENS = 300_000

FEATURES = ("hits", "density", "weight", "heaviest", "near_you", "disguised_hits", "disguised", "capitals", "signs",
            "shouts", "second_person", "words")


def plain_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def lexicon_forms(word: str) -> list[str]:
    """The lexicon entries that would cover a word: itself, and its beginnings marked with ``*``."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


class Marks(dict):
    """What a white-space separated token tells, looked up once for each distinct token.

    A token's value is None, or (lexicon weight, is second person, is disguised, weight
    once undisguised).
    """

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def weight(self, words: list[str]) -> float:
        return max((self.lexicon[f] for w in words for f in lexicon_forms(w) if f in self.lexicon), default=0.0)

    def __missing__(self, token: str) -> tuple | None:
        if len(self) > KNOWN_TOKENS:
            self.clear()
        words, disguised = plain_words(token), _DISGUISED.search(token)
        mark = (self.weight(words), not SECOND_PERSON.isdisjoint(words), disguised is not None,
                self.weight(plain_words(disguised[0].translate(DISGUISES))) if disguised else 0.0)
        self[token] = mark = mark if any(mark) else None
        return mark


def text_features(text: str | None, marks: Marks) -> list[float]:
    """The values of FEATURES for one text; a null, empty or blank text has only zeros."""
    tokens = (text or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    found = [(i, mark) for i, mark in enumerate(map(marks.__getitem__, tokens)) if mark]
    hits = [(i, mark[0]) for i, mark in found if mark[0]]
    persons = [i for i, mark in found if mark[1]]
    near = 0
    for i, _ in hits:
        at = bisect_left(persons, i - NEAR_WORDS)
        near += at < len(persons) and persons[at] <= i + NEAR_WORDS
    undisguised = sum(1 for _, mark in found if mark[3])
    data, n = text.encode(errors="replace"), len(tokens)
    without = [len(data) - len(data.translate(None, signs)) for signs in (_CAPITALS, _SIGNS, b"!?")]
    return [
        math.log1p(len(hits)), len(hits) / n, sum(w for _, w in hits) / n, max((w for _, w in hits), default=0.0),
        near / n, math.log1p(undisguised), sum(1 for _, mark in found if mark[2]) / n,
        *(count / len(data) for count in without), len(persons) / n, math.log1p(n)]


def learn_lexicon(labelled: DataFrame, entries: int = LEXICON_ENTRIES) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, with their log-odds.

    ``labelled`` has text and toxic (0 or 1). At most ``entries`` are returned, the ones in
    most toxic documents first.
    """

    def count(batches):
        seen = (Counter(), Counter())
        totals = [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update({f for word in set(plain_words(text or "")) for f in lexicon_forms(word)})
                totals[toxic] += 1
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *terms], pa.string()),
            "clean": pa.array([totals[0], *(seen[0][t] for t in terms)], pa.int64()),
            "toxic": pa.array([totals[1], *(seen[1][t] for t in terms)], pa.int64())})

    counts = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "term string, clean bigint, toxic bigint")
    counts = materialize(counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                         .where(f"term IS NULL OR toxic >= {LEAST_TOXIC}"), "lexicon")
    totals = counts.where("term IS NULL").first()
    if totals is None or not totals["clean"] or not totals["toxic"]:
        return {}
    lift = (F.col("toxic") + 0.5) / totals["toxic"] / ((F.col("clean") + 0.5) / totals["clean"])
    best = (counts.where("term IS NOT NULL").withColumn("lift", lift).where(F.col("lift") >= LEAST_LIFT)
            .orderBy(F.desc("toxic"), F.desc("lift"), "term").limit(entries))
    return {row["term"]: math.log(row["lift"]) for row in best.collect()}


def _with_features(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``documents`` (row, text) with their features in place of the text."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def describe(batches):
        marks = Marks(shared.value)
        for batch in batches:
            values = np.array([text_features(t.as_py(), marks) for t in batch.column(1)])
            values = values.reshape(batch.num_rows, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T)], names=["row", *FEATURES])

    schema = StructType([documents.schema["row"], *(StructField(name, DoubleType()) for name in FEATURES)])
    described = documents.select("row", "text").mapInArrow(describe, schema)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described).select("row", "features")


class ToxicityModel:
    """A fitted lexicon, its trees and their calibration; ``rate`` alone if one class was missing."""

    def __init__(self, rate: float, lexicon: dict[str, float] | None = None, trees=None, calibration=None):
        self.rate, self.lexicon, self.trees, self.calibration = rate, lexicon or {}, trees, calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """One row (row, score) for every row of ``documents`` (row, text)."""
        if self.trees is None:
            return documents.select("row", F.lit(self.rate).alias("score"))
        raw = _margins(self.trees, _with_features(documents, self.lexicon))
        calibrated = self.calibration.transform(raw)
        return calibrated.select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _margins(trees, described: DataFrame) -> DataFrame:
    margin = vector_to_array("rawPrediction")[1]
    return trees.transform(described).withColumn("margin", margin).drop("rawPrediction", "probability", "prediction")


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                 fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit a model to ``documents`` (doc_id, text) as ``labels`` (doc_id, toxic) mark them.

    Only labelled documents for which ``usable`` (an expression over doc_id) holds are
    learned from, and at most about ``fit_documents`` of them. Labels other than 0 and 1 are
    ignored; a document marked both ways counts as toxic. Three quarters of the sample grow
    the lexicon and the trees, the rest calibrates them. If the sample lacks toxic or clean
    documents, every text gets the share of toxic ones (0 without labels).
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    if usable is not None:
        marked = marked.where(usable)
    marked = marked.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_documents / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(1_000_000 * share))
    sample = materialize(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))), "labelled")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    lexicon = learn_lexicon(sample.where("part > 0")) if len(sizes) == 2 else {}
    if not lexicon:
        return ToxicityModel(rate)
    row = F.struct(F.col("toxic").cast("double").alias("label"), "part").alias("row")
    described = materialize(_with_features(sample.select(row, "text"), lexicon).select("row.*", "features"), "features")
    described = described.coalesce(described.sparkSession.sparkContext.defaultParallelism)
    trees = GBTClassifier(maxIter=12, maxDepth=3, maxBins=32, stepSize=0.3, seed=7).fit(described.where("part > 0"))
    held = _margins(trees, described.where("part = 0"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(held)
    return ToxicityModel(rate, lexicon, trees, calibration)
