"""Log-probabilities of texts from online logistic mixing of hashed-context bit predictors.

Every word is coded as a path of bits: frequent words have codes of their own, all others
share one with the words of the same ending and are then told apart by their frequency, and
a word never seen in training is spelled byte by byte. Each bit is predicted from several
hashed contexts, whose counts come from all training documents. While a text is read,
the predictions are combined by weights that belong to the bit's depth in its code and
follow what the text has shown so far, and a last table corrects what the mix still gets wrong.
"""

from __future__ import annotations

import heapq
import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tiffin.llm.words import span_hashes, text_bytes, text_slices, word_spans
from tiffin.session import materialize

#: Texts are gathered into chunks of about this size, each with a dictionary of its own.
CHUNK_BYTES = 12 << 20
FREQUENT_WORDS = 4096
SLOT_BITS = 18
#: Neighbouring slots whose counts are added up together.
BLOCK_SLOTS = 1 << 8
ENDINGS = 256
#: The most common runs of four letters that spelling knows.
LETTER_RUNS = 1 << 18
#: Words learned from between two updates of the weights, and words mixed together.
UPDATE_WORDS, MIXED_WORDS = 32, 1 << 16
#: Words whose contexts are held in memory at once.
PART_WORDS = 1 << 18
LEARNING_RATE = 0.02
FIRST_WEIGHTS = (0.15, 0.35, 0.35, 0.3)
GATES, CORRECTIONS = 8, 24

_END, _END_LEAF = np.uint64(0x9E3779B97F4A7C15), ENDINGS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_CHUNK = ("chunk bigint, doc_ids array<bigint>, learned array<boolean>, lengths array<int>, sizes array<bigint>, words binary, "
          "hashes array<bigint>, endings array<int>, counts array<bigint>, spelled array<binary>, "
          "runs array<bigint>, run_counts array<bigint>")
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double, n_bytes bigint")


_GAP = b"   "


def _letter_runs(words: list[bytes]) -> np.ndarray:
    """Every four neighbouring bytes, as one number, of words set between three spaces each."""
    line = _LOWER[np.frombuffer(_GAP + _GAP.join([*words, b""]), np.uint8)].astype(np.uint32)
    return line[:-3] << np.uint32(24) | line[1:-2] << np.uint32(16) | line[2:-1] << np.uint32(8) | line[3:]


class Spelling:
    """Probability of a word's letters, each from the three before it and, where those are rare, from fewer."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []
        for letters in range(1, 5):
            mask = np.uint32((1 << 8 * letters) - 1)
            self.levels.append([self._totals(keys, counts) for keys in (runs & mask, (runs & mask) >> np.uint32(8))])

    @staticmethod
    def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.append(keys, np.uint32(0)), return_inverse=True)
        return keys, np.bincount(at, np.append(counts, 0))

    def costs(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word and the gap after it."""
        runs = _letter_runs(words)
        p = np.full(len(runs), 1 / 256)
        for letters, (own, before) in enumerate(self.levels, 1):
            keys = runs & np.uint32((1 << 8 * letters) - 1)
            n, total = (self._found(*table, k) for table, k in ((own, keys), (before, keys >> np.uint32(8))))
            p = (n + 2 * p) / (total + 2)
        sizes = np.array([len(word) for word in words])
        sums = np.concatenate([[0], np.cumsum(np.log10(p))])
        begins = np.cumsum(sizes + 3) - sizes - 3
        return sums[begins + sizes + 1] - sums[begins]

    @staticmethod
    def _found(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, counts[at], 0)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 as four planes of bytes, of which the higher ones compress to little."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(planes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _chunk(part: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """Some documents (doc_id, text, learned) as word numbers with the dictionary of their words."""
    data, bounds = text_bytes(part.column(1))
    starts, ends = word_spans(data, bounds)
    first = np.searchsorted(starts, bounds)
    words = np.insert(span_hashes(data, starts, ends), first[1:], _END)
    # 32 bits hold any place in a chunk; the wide arrays go before the words are sorted.
    starts, ends = starts.astype(np.uint32), ends.astype(np.uint32)
    ending = _LOWER[data[ends - 1]] * np.uint8(31)
    ending += np.where(ends - starts > 1, _LOWER[data[np.maximum(ends, 2) - 2]], np.uint8(0))
    ending = np.insert(ending, first[1:], 0)
    lengths = np.diff(first) + 1
    learned = np.array(part.column(2).to_pylist(), bool)
    coded = pa.array(words.view(np.int64)).dictionary_encode()
    del words
    hashes, numbered = coded.dictionary.to_numpy().view(np.uint64), coded.indices.to_numpy()
    # Of all places of a word the first is written last, and stays.
    at = np.empty(len(hashes), np.uint32)
    at[numbered[::-1]] = np.arange(len(numbered), dtype=np.uint32)[::-1]
    counts = np.bincount(numbered[np.repeat(learned, lengths)], minlength=len(hashes))
    # Common words get small numbers, and equally common ones stand in order: both keep the stored bytes few.
    by_count = np.lexsort((hashes, -np.bincount(numbered)))
    new_number = np.empty(len(by_count), np.uint32)
    new_number[by_count] = np.arange(len(by_count))
    hashes, at, counts, numbered = hashes[by_count], at[by_count], counts[by_count], new_number[numbered]
    place = at - np.searchsorted(np.cumsum(lengths), at, "right")
    raw, real = memoryview(data), hashes != _END
    seen, unseen = ([bytes(raw[a:b]) for a, b in zip(starts[p], ends[p])]
                    for p in (place[real & (counts > 0)], place[real & (counts == 0)]))
    runs, run_counts = np.unique(_letter_runs(seen), return_counts=True)
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([number], pa.int64()), "doc_ids": pa.array([part.column(0)], pa.list_(pa.int64())),
        "learned": pa.array([learned], pa.list_(pa.bool_())), "lengths": pa.array([lengths], pa.list_(pa.int32())),
        "sizes": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
        "words": [_pack(numbered)], "hashes": pa.array([hashes.view(np.int64)]),
        "endings": pa.array([ending[at]], pa.list_(pa.int32())), "counts": pa.array([counts], pa.list_(pa.int64())),
        "spelled": pa.array([unseen], pa.list_(pa.binary())),
        "runs": pa.array([runs.astype(np.int64)]), "run_counts": pa.array([run_counts], pa.list_(pa.int64()))})


def _chunks(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, learned) as chunks of word numbers with their dictionaries."""

    def gather(batches):
        from pyspark import TaskContext

        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in text_slices(batch, 1, CHUNK_BYTES):
                yield _chunk(part, next(numbers))

    return documents.mapInArrow(gather, _CHUNK)


class WordCodes(NamedTuple):
    """A prefix code over leaves: one for each ending, the end of a text and each frequent word."""

    hashes: np.ndarray
    leaves: np.ndarray
    first: np.ndarray
    length: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, frequent: list[tuple[int, int]], endings: list[int], texts: int) -> WordCodes:
        """Huffman codes for ``frequent`` (hash, count), the words left of each ending, and ends of texts."""
        weights = [n + 1 for n in endings] + [texts + 1] + [n for _, n in frequent]
        heap = [(weight, leaf) for leaf, weight in enumerate(weights)]
        heapq.heapify(heap)
        parent, number = {}, len(weights)
        while len(heap) > 1:
            (low, one), (high, other) = heapq.heappop(heap), heapq.heappop(heap)
            parent[one], parent[other] = (number, 0), (number, 1)
            heapq.heappush(heap, (low + high, number))
            number += 1
        paths = []
        for leaf in range(len(weights)):
            path = []
            while leaf in parent:
                leaf, bit = parent[leaf]
                path.append((leaf - len(weights), bit))
            paths.append(path[::-1])
        length = np.array([len(path) for path in paths])
        nodes, bits = np.array([step for path in paths for step in path]).T
        hashes = np.array([h for h, _ in frequent], np.int64).view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], order + ENDINGS + 1, np.cumsum(length) - length, length, nodes.astype(np.uint32),
                   bits.astype(np.int64))

    def leaf(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        leaves = endings.astype(np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            leaves = np.where(self.hashes[at] == hashes, self.leaves[at], leaves)
        return np.where(hashes == _END, _END_LEAF, leaves)


def _contexts(leaves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every word four context hashes: none, the last word, the last two, the last very frequent one."""
    place = np.arange(len(leaves))
    begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
    last, before = (np.where(place - k >= begin, np.roll(leaves, k), -1) + 2 for k in (1, 2))
    common = (leaves >= ENDINGS + 1) & (leaves < ENDINGS + 257)
    at = np.maximum.accumulate(np.where(common, place, -1))
    at = np.concatenate([[-1], at[:-1]])
    common = np.where(at >= begin, leaves[at], -1) + 2
    hashes = [np.zeros(len(leaves), np.int64), last * 0x2545F491, last * 0x9E3779B1 + before * 0x85EBCA77, common * 0xC2B2AE3D]
    return np.stack([h.astype(np.uint32) for h in hashes])


def _steps(codes: WordCodes, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of the words' codes: the word's position, the step in all codes, and its depth."""
    length = codes.length[leaves]
    word = np.repeat(np.arange(len(leaves)), length)
    depth = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    return word, codes.first[leaves][word] + depth, depth


def _slots(context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    mixed = (context ^ (nodes * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)


def _parts(lengths: np.ndarray):
    """Texts in order, as many at once as have about PART_WORDS words: their slice, and that of their words."""
    ends = np.cumsum(lengths)
    cuts = [0, *(np.flatnonzero(np.diff(ends // PART_WORDS)) + 1).tolist(), len(lengths)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield slice(start, end), slice(int(ends[start] - lengths[start]), int(ends[end - 1]))


def _count_bits(chunks: DataFrame, codes) -> DataFrame:
    """How often each slot of each context table was followed by a 0 and by a 1, in training documents.

    Every row (block, counts) has the two counts of each of BLOCK_SLOTS neighbouring slots.
    """

    def count(batches):
        tables = np.zeros((len(FIRST_WEIGHTS), 2 << SLOT_BITS), np.int64)

        def add(leaves: np.ndarray, contexts: np.ndarray) -> None:
            for start in range(0, len(leaves), MIXED_WORDS):
                part = slice(start, start + MIXED_WORDS)
                word, step, _ = _steps(codes.value, leaves[part])
                nodes, bits = codes.value.nodes[step], codes.value.bits[step]
                for table, context in zip(tables, contexts[:, part]):
                    table += np.bincount(_slots(context[word], nodes).astype(np.int64) * 2 + bits, minlength=len(table))

        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column(0)[row].values.to_numpy()
                learned = np.array(batch.column(1)[row].as_py(), bool)
                words = _unpack(batch.column(2)[row])
                leaf = codes.value.leaf(batch.column(3)[row].values.to_numpy().view(np.uint64),
                                        batch.column(4)[row].values.to_numpy())
                for texts, part in _parts(lengths):
                    leaves, own = leaf[words[part]], np.repeat(learned[texts], lengths[texts])
                    add(leaves[own], _contexts(leaves, lengths[texts])[:, own])
        blocks = tables.reshape(-1, 2 * BLOCK_SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks)), pa.int32()), pa.array(map(_pack, blocks), pa.binary())],
                                         names=["block", "counts"])

    def add_up(batches):
        sums = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + _unpack(counts).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.int64()))],
                                         names=["block", "counts"])

    counted = chunks.select("lengths", "learned", "words", "hashes", "endings").mapInArrow(count, "block int, counts binary")
    return counted.repartition("block").mapInArrow(add_up, "block int, counts array<bigint>")


def _mixed(votes: np.ndarray, bits: np.ndarray, gates: np.ndarray, text: np.ndarray, weights: np.ndarray,
           errors: np.ndarray) -> np.ndarray:
    """Log-probability of each bit; ``weights`` and ``errors`` of the bits' texts learn from them afterwards."""
    chosen = text * GATES + gates
    mix = np.einsum("ij,ij->j", votes, weights[chosen].T)
    p = 1 / (1 + np.exp(-np.clip(mix, -12, 12)))
    band = text * CORRECTIONS + (p * CORRECTIONS).astype(np.int64)
    refined = np.clip(p + errors[0, band] / (errors[1, band] + 40), 1 / 4096, 4095 / 4096)
    miss = bits - p
    for vote, column in zip(votes, weights.T):
        column += LEARNING_RATE * np.bincount(chosen, vote * miss, len(weights)) / np.sqrt(
            1 + np.bincount(chosen, minlength=len(weights)))
    errors[0] += np.bincount(band, miss, errors.shape[1])
    errors[1] += np.bincount(band, minlength=errors.shape[1])
    return np.log10(np.where(bits == 1, refined, 1 - refined))


def mixed_scores(leaves: np.ndarray, lengths: np.ndarray, codes: WordCodes, tables: np.ndarray) -> np.ndarray:
    """Log10 probability of every text's path through the codes. ``tables`` has each slot's log-odds of a 1."""
    contexts, scores = _contexts(leaves, lengths), np.zeros(len(lengths))
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    groups = np.cumsum(lengths[order]) // MIXED_WORDS
    for group in np.split(order, np.flatnonzero(np.diff(groups)) + 1) if len(order) else []:
        weights = np.tile(np.array(FIRST_WEIGHTS), (len(group) * GATES, 1))
        errors = np.zeros((2, len(group) * CORRECTIONS))
        longest = int(lengths[group].max())
        rounds = max(UPDATE_WORDS, MIXED_WORDS // len(group) // UPDATE_WORDS * UPDATE_WORDS)
        for start in range(0, longest, rounds):
            size = np.clip(lengths[group] - start, 0, rounds)
            text = np.repeat(np.arange(len(group)), size)
            offset = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            by_round = np.argsort(offset // UPDATE_WORDS, kind="stable")
            text, offset = text[by_round], offset[by_round]
            words = begins[group][text] + start + offset
            word, step, depth = _steps(codes, leaves[words])
            nodes, bits, gates = codes.nodes[step], codes.bits[step], np.minimum(depth, GATES - 1)
            votes = np.stack([table[_slots(context[words][word], nodes)] for table, context in zip(tables, contexts)])
            ends = np.searchsorted((offset // UPDATE_WORDS)[word], np.arange(1, -(-rounds // UPDATE_WORDS) + 1))
            begin, owner = 0, text[word]
            for end in ends.tolist():
                if end > begin:
                    part = slice(begin, end)
                    inside = np.unique(owner[part]) if len(group) > 4 * (end - begin) // UPDATE_WORDS else None
                    scores[group] += _round(votes[:, part], bits[part], gates[part], owner[part], weights, errors, inside)
                begin = end
    return scores


def _round(votes, bits, gates, owner, weights, errors, inside) -> np.ndarray:
    """One round of ``_mixed``; when few texts are still ``inside``, only their state is touched."""
    texts = len(weights) // GATES
    if inside is None:
        return np.bincount(owner, _mixed(votes, bits, gates, owner, weights, errors), texts)
    of_weights = (inside[:, None] * GATES + np.arange(GATES)).ravel()
    of_errors = (inside[:, None] * CORRECTIONS + np.arange(CORRECTIONS)).ravel()
    own_weights, own_errors = weights[of_weights], errors[:, of_errors]
    local = np.searchsorted(inside, owner)
    found = _mixed(votes, bits, gates, local, own_weights, own_errors)
    weights[of_weights], errors[:, of_errors] = own_weights, own_errors
    return np.bincount(owner, found, texts)


def score_texts(documents: DataFrame, learned: Column) -> DataFrame:
    """Score every document (doc_id, text) with a model of those for which ``learned`` holds.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens met in
    training), train_tokens, base_score (smoothed word frequencies alone), score (log10 of
    the model's probability of the text) and n_bytes; ``-score / log10(2) / n_bytes`` is
    the text's bits per byte. A null or empty text holds only its end. Without training
    documents every word is spelled.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(learned, F.lit(False)))
    # Rows of one file are held in memory together, and a chunk is large.
    chunks = materialize(_chunks(rows), "chunks", maxRecordsPerFile=1)
    counts = chunks.select(F.inline(F.arrays_zip("hashes", "endings", "counts"))).where("counts > 0")
    counts = materialize(counts.groupBy(F.col("hashes").alias("hash")).agg(
        F.sum("counts").alias("n"), F.first("endings").alias("ending")), "counts")
    model = _fit(chunks, counts)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield shared.value.scores({name: batch.column(name)[row] for name in batch.schema.names})

    met = chunks.select("chunk", F.posexplode("hashes").alias("at", "hash")).join(counts, "hash")
    met = met.groupBy("chunk").agg(F.collect_list(F.struct("at", "n")).alias("met"))
    needed = chunks.select("chunk", "doc_ids", "learned", "lengths", "sizes", "words", "hashes", "endings", "counts",
                           "spelled")
    # With a fixed number of parts Spark does not merge them, so few chunks are sent to Python at once.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return needed.repartition(parts, "chunk").join(met, "chunk", "left").mapInArrow(score, SCORES)


def _fit(chunks: DataFrame, counts: DataFrame) -> LanguageModel:
    end = int(_END.view(np.int64))
    words = counts.where(F.col("hash") != end)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = counts.where(F.col("hash") == end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = words.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).collect()
    rest = np.zeros((2, ENDINGS))
    for row in words.groupBy("ending").agg(F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("int")).alias("once")).collect():
        rest[:, row["ending"]] = row["n"], row["once"]
    for row in frequent:
        rest[:, row["ending"]] -= row["n"], row["n"] == 1
    codes = WordCodes.build([(row["hash"], row["n"]) for row in frequent], rest[0].tolist(), texts)

    spark = chunks.sparkSession
    runs = (chunks.select(F.inline(F.arrays_zip("runs", "run_counts"))).groupBy("runs").agg(F.sum("run_counts").alias("n"))
            .orderBy(F.desc("n"), "runs").limit(LETTER_RUNS).toArrow())
    spelling = Spelling(runs.column("runs").to_numpy().astype(np.uint32), runs.column("n").to_numpy())
    found = _count_bits(chunks, spark.sparkContext.broadcast(codes)).toArrow()
    tables = np.zeros(len(FIRST_WEIGHTS) << SLOT_BITS, np.float32).reshape(-1, BLOCK_SLOTS)
    for block, counts in zip(found.column("block").to_pylist(), found.column("counts")):
        zeros, ones = counts.values.to_numpy().reshape(-1, 2).T + 0.4
        tables[block] = np.log(ones / zeros)
    return LanguageModel(codes, tables.reshape(len(FIRST_WEIGHTS), -1), *rest, total, distinct, spelling)


class LanguageModel(NamedTuple):
    """Everything that scoring needs, of a size that does not depend on the corpus."""

    codes: WordCodes
    tables: np.ndarray
    rest: np.ndarray
    once: np.ndarray
    total: int
    distinct: int
    spelling: Spelling

    def scores(self, chunk: dict) -> pa.RecordBatch:
        """Scores of all texts of one chunk, whose dictionary ``met`` has the training counts of."""
        lengths, hashes, endings = (chunk[name].values.to_numpy() for name in ("lengths", "hashes", "endings"))
        words = _unpack(chunk["words"])
        counts = np.zeros(len(hashes), np.int64)
        if chunk["met"].is_valid:
            at, n = chunk["met"].values.flatten()
            counts[at.to_numpy()] = n.to_numpy()
        endings = endings.astype(np.int64)
        leaves = self.codes.leaf(hashes.view(np.uint64), endings)
        # A word without a code of its own also costs its share among the words of its ending, or its spelling.
        unseen = (self.once[endings] + 1) / (self.rest[endings] + self.once[endings] + 1)
        share = (1 - unseen) * counts / np.maximum(self.rest[endings], 1)
        own = np.log10(np.where(counts > 0, np.maximum(share, 1e-300), unseen))
        spelled = chunk["spelled"].as_py()
        if spelled:
            new_here = (chunk["counts"].values.to_numpy() == 0) & (hashes.view(np.uint64) != _END)
            own[new_here] += np.where(counts[new_here] > 0, 0, self.spelling.costs(spelled))
        own[leaves >= ENDINGS] = 0
        base = np.log10(counts + 0.1) - np.log10(self.total + 0.1 * (self.distinct + 1))
        sums = [np.zeros(len(lengths)) for _ in range(3)]
        for texts, part in _parts(lengths):
            numbers, sizes = words[part], lengths[texts]
            begins = np.cumsum(sizes) - sizes
            for out, values in zip(sums, (base, own, counts > 0)):
                out[texts] = np.add.reduceat(values[numbers], begins, dtype=float)
            sums[1][texts] += mixed_scores(leaves[numbers], sizes, self.codes, self.tables)
        return pa.RecordBatch.from_pydict({
            "doc_id": chunk["doc_ids"].values, "held_out": pa.array([not x for x in chunk["learned"].as_py()], pa.bool_()),
            "n_tokens": pa.array(lengths, pa.int64()), "n_known": pa.array(sums[2].astype(np.int64)),
            "train_tokens": pa.array(np.full(len(lengths), self.total), pa.int64()),
            "base_score": sums[0], "score": sums[1],
            "n_bytes": chunk["sizes"].values})
