"""Benchmark passages in training documents, found in a latent space of their TF-IDF vectors.

The benchmark's passages are weighted by how rare their words are in the corpus, and a
randomised singular value decomposition, whose products run as Spark jobs, gives them a
low-dimensional space. Every window of every document is folded into it; windows that point
the same way as a passage are candidates. A candidate is a leak if it has enough of the
passage's words in the passage's order, and the words that answer it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tiffin.llm.words import text_slices, word_hashes

TERM_BITS = 18
RANK, SPARE, POWER_STEPS = 96, 16, 2
#: Words in half a window, and most words of a benchmark passage; longer items are cut into several.
HALF_WINDOW, PASSAGE_WORDS = 16, 64
#: Least cosine of a candidate, and least share of a window's weight that lies in benchmark words.
COSINE, COVERED = 0.45, 0.2
#: Least share of a passage's words that a leak has in order, and of the words that answer it.
IN_ORDER, ANSWERED = 0.6, 0.5
#: Benchmark passages compared at once.
PASSAGES_AT_ONCE = 20_000
SLICE_BYTES = 1 << 22

LEAKS = "doc_id bigint, item_id bigint, in_order double, cosine double, first_word bigint"


class Passage(NamedTuple):
    item_id: int
    words: np.ndarray
    answer: frozenset


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def benchmark_passages(benchmark: DataFrame) -> list[Passage]:
    """The passages of all items (item_id, text, and optionally answer), with the hashes of their words."""
    has_answer = "answer" in benchmark.columns
    rows = benchmark.select("item_id", "text", *(["answer"] if has_answer else [])).collect()
    words, bounds = word_hashes(pa.array([row["text"] for row in rows], pa.string()))
    answers, answer_bounds = word_hashes(pa.array([row["answer"] if has_answer else None for row in rows], pa.string()))
    found = []
    for i, row in enumerate(rows):
        own, answer = words[bounds[i]:bounds[i + 1]], answers[answer_bounds[i]:answer_bounds[i + 1]]
        if len(own) and row["item_id"] is not None:
            found += [Passage(row["item_id"], part, frozenset(answer.tolist()))
                      for part in np.array_split(own, -(-len(own) // PASSAGE_WORDS))]
    return found


def _term_counts(documents: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each wanted term occurs in all documents, and the number of all words."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        totals, words_read = np.zeros(1 << TERM_BITS, np.int64), 0
        for batch in batches:
            for part in text_slices(batch, 0, SLICE_BYTES):
                words, _ = word_hashes(part.column(0))
                totals += np.bincount(_terms(words), minlength=len(totals))
                words_read += len(words)
        terms = shared.value[totals[shared.value] > 0]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, -1)), pa.array(np.append(totals[terms], words_read))],
                                         names=["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = (rows.column(name).to_numpy() for name in ("term", "n"))
    counts = np.zeros(1 << TERM_BITS, np.int64)
    counts[terms[terms >= 0]] = n[terms >= 0]
    return counts[wanted], int(n[terms < 0].sum())


def latent_space(matrix: DataFrame, n_terms: int, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors (terms x rank) of a sparse matrix of rows (terms, weights).

    A random start is multiplied by the matrix and its transpose, row by row on the executors
    and summed per term, and made orthogonal in between.
    """
    width = min(n_terms, rank + SPARE)
    names = [f"y{i}" for i in range(width)]
    context = matrix.sparkSession.sparkContext
    basis = np.random.default_rng(11).standard_normal((n_terms, width))
    for step in range(POWER_STEPS + 1):
        basis, _ = np.linalg.qr(basis)
        shared = context.broadcast(basis)

        def multiply(batches):
            product = np.zeros(shared.value.shape)
            for batch in batches:
                for terms, weights in zip(batch.column(0), batch.column(1)):
                    terms, weights = terms.values.to_numpy(), weights.values.to_numpy()
                    np.add.at(product, terms, np.outer(weights, weights @ shared.value[terms]))
            used = np.flatnonzero(product.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, product[used].T.copy())], names=["term", *names])

        rows = matrix.mapInArrow(multiply, "term bigint, " + ", ".join(f"{name} double" for name in names))
        rows = rows.groupBy("term").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
        product = np.zeros((n_terms, width))
        product[rows.column("term").to_numpy()] = np.stack([rows.column(name).to_numpy() for name in names], axis=1)
        if step == POWER_STEPS:
            _, rotation = np.linalg.eigh(basis.T @ product)
            return basis @ rotation[:, ::-1][:, :rank]
        basis = product


def in_order(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of a passage, given as bit masks of its words, and ``words``."""
    every = (1 << length) - 1
    row = every
    for word in words:
        mask = masks.get(word)
        if mask:
            match = row & mask
            row = (row + match | row - match) & every
    return length - row.bit_count()


class Searcher:
    """Finds a block of passages in texts; its size is set by the block, not by the corpus."""

    def __init__(self, passages: list[Passage], terms: np.ndarray, rarity: np.ndarray, other_rarity: float, space: np.ndarray):
        self.passages = passages
        self.column = np.full(1 << TERM_BITS, len(terms), np.int32)
        self.column[terms] = np.arange(len(terms))
        self.weight = np.append(rarity, other_rarity).astype(np.float32) ** 2
        self.vectors = np.vstack([space * rarity[:, None], np.zeros((1, space.shape[1]))]).astype(np.float32)
        latent = np.stack([self.vectors[self.column[_terms(p.words)]].sum(axis=0) for p in passages])
        self.directions = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).T.copy()
        self.masks, self.answers = [], []
        for passage in passages:
            masks: dict[int, int] = {}
            for i, word in enumerate(passage.words.tolist()):
                masks[word] = masks.get(word, 0) | 1 << i
            rare_first = np.argsort(-self.weight[self.column[_terms(passage.words)]], kind="stable")
            self.masks.append(masks)
            self.answers.append(passage.answer or frozenset(passage.words[rare_first[:-(-len(rare_first) // 3)]].tolist()))

    def search(self, texts: pa.Array) -> list[tuple]:
        """(text, passage, share in order, cosine, first word) of each leak, at most one for a text and a passage."""
        words, bounds = word_hashes(texts)
        lengths = np.diff(bounds)
        halves = -(-lengths // HALF_WINDOW)
        text = np.repeat(np.arange(len(lengths)), halves)
        if not len(text):
            return []
        place = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)
        starts = bounds[:-1][text] + place * HALF_WINDOW
        column = self.column[_terms(words)]
        weight = self.weight[column]
        known = np.add.reduceat(np.where(column < len(self.vectors) - 1, weight, 0), starts)
        total = np.add.reduceat(weight, starts)
        more = np.append(text[1:] == text[:-1], False)
        following = np.minimum(np.arange(len(text)) + 1, len(text) - 1)
        pair_known, pair_total = (x + np.where(more, x[following], 0) for x in (known, total))
        windows = np.flatnonzero((pair_known >= COVERED * pair_total) & (more | (place == 0)))
        needed = np.unique(np.concatenate([windows, windows[more[windows]] + 1]))
        if not len(needed):
            return []
        sizes = np.minimum(HALF_WINDOW, bounds[1:][text[needed]] - starts[needed])
        inside = np.arange(sizes.sum()) + np.repeat(starts[needed] - (np.cumsum(sizes) - sizes), sizes)
        sums = np.add.reduceat(self.vectors[column[inside]], np.cumsum(sizes) - sizes)
        sums = np.vstack([sums, np.zeros((1, sums.shape[1]), np.float32)])
        first, second = np.searchsorted(needed, windows), np.searchsorted(needed, windows + 1)
        latent = sums[first] + sums[np.where(more[windows], second, len(needed))]
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        found: dict[tuple[int, int], tuple] = {}
        for block in range(0, len(windows), 4096):
            cosine = latent[block:block + 4096] @ self.directions
            for w, p in zip(*np.nonzero(cosine >= COSINE)):
                window = windows[block + w]
                key = int(text[window]), int(p)
                if key not in found:
                    share, begin = self._share(words, bounds, key, int(starts[window]))
                    if share >= IN_ORDER:
                        found[key] = (*key, share, float(cosine[w, p]), begin - int(bounds[key[0]]))
        return list(found.values())

    def _share(self, words: np.ndarray, bounds: np.ndarray, key: tuple[int, int], start: int) -> tuple[float, int]:
        text, p = key
        length = len(self.passages[p].words)
        begin = max(int(bounds[text]), start - length)
        region = words[begin:min(int(bounds[text + 1]), start + 2 * HALF_WINDOW + length)].tolist()
        answer = self.answers[p]
        if len(answer.intersection(region)) < ANSWERED * len(answer):
            return 0.0, begin
        return in_order(self.masks[p], length, region) / length, begin


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items whose passages stand in ``documents`` (doc_id, text), verbatim or reworded.

    Returns one row for each document and item: doc_id, item_id, in_order (share of a
    passage's words found in its order), cosine, and first_word (where the compared region
    of the document begins). ``benchmark`` has item_id and text; with a column ``answer``,
    half of the answer's words must occur too, else the third of a passage's words that are
    rarest in the corpus stands for it. Items and documents without words leak nothing.
    """
    spark = documents.sparkSession
    passages = benchmark_passages(benchmark)
    if not passages:
        return spark.createDataFrame([], LEAKS)
    terms = np.unique(_terms(np.concatenate([p.words for p in passages])))
    counts, words_read = _term_counts(documents, terms)
    windows = max(1.0, words_read / (2 * HALF_WINDOW))
    rarity = np.log1p(windows / (counts + 1))
    columns = [np.unique(np.searchsorted(terms, _terms(p.words)), return_counts=True) for p in passages]
    matrix = spark.createDataFrame(
        pa.table({"terms": pa.array([c for c, _ in columns], pa.list_(pa.int64())),
                  "weights": pa.array([n * rarity[c] for c, n in columns], pa.list_(pa.float64()))}))
    space = latent_space(matrix, len(terms))
    found = None
    for start in range(0, len(passages), PASSAGES_AT_ONCE):
        block = Searcher(passages[start:start + PASSAGES_AT_ONCE], terms, rarity, 0.8 * float(np.log1p(windows)), space)
        leaks = _search(documents, spark.sparkContext.broadcast(block))
        found = leaks if found is None else found.union(leaks)
    best = F.max(F.struct("in_order", "cosine", "first_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search(documents: DataFrame, searcher) -> DataFrame:
    def search(batches):
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                rows = list(zip(*searcher.value.search(part.column(1)))) or [()] * 5
                items = [searcher.value.passages[p].item_id for p in rows[1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows[0], pa.int64())), pa.array(items, pa.int64()),
                     pa.array(rows[2], pa.float64()), pa.array(rows[3], pa.float64()), pa.array(rows[4], pa.int64())],
                    names=["doc_id", "item_id", "in_order", "cosine", "first_word"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, LEAKS)
