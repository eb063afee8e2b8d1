"""Best-fit packing of documents into training sequences under conflict constraints.

Open sequences are ordered by the room they have left. Each carries a bitmap of the
sources and one of the duplicate clusters it holds; the search for a document starts at
the smallest room that fits and moves on to the next larger one until it finds a sequence
that holds neither its source nor its cluster.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tiffin.llm.near_duplicates import SKETCH, TOGETHER_BYTES, join_groups, sketch_columns
from tiffin.llm.token_codes import TokenCounts, token_counts
from tiffin.llm.words import mix, shingles_of_words, span_hashes, text_bytes, text_slices, word_spans
from tiffin.session import materialize

SEQUENCE_TOKENS = 2048
#: Documents packed together; sequences never mix documents of different batches.
PACKED_TOGETHER = 50_000

PACKED = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, position bigint"


def bit_masks(values: pd.Series) -> dict:
    """One bit for each value that occurs more than once; others can conflict with nothing."""
    counts = values.value_counts()
    return {value: 1 << i for i, value in enumerate(sorted(counts[counts > 1].index))}


class Sequences:
    """Sequences of one batch, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        #: For each room: open sequences by their pair of bitmaps, so equal ones are tested once.
        self.by_room: list[dict] = [{} for _ in range(capacity + 1)]
        self.rooms = 0

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's position in it.

        ``source`` and ``cluster`` are single-bit masks (0: no constraint).
        """
        rooms = self.rooms >> length
        while rooms:
            room = length + (rooms & -rooms).bit_length() - 1
            for held, numbers in self.by_room[room].items():
                if not (held[0] & source or held[1] & cluster):
                    number = numbers.pop()
                    if not numbers:
                        del self.by_room[room][held]
                        if not self.by_room[room]:
                            self.rooms ^= 1 << room
                    self._open(number, room - length, (held[0] | source, held[1] | cluster))
                    return number, self.capacity - room
            rooms = self.rooms >> (room + 1) << (room + 1 - length)
        number, self.count = self.count, self.count + 1
        self._open(number, self.capacity - length, (source, cluster))
        return number, 0

    def _open(self, number: int, room: int, held: tuple[int, int]) -> None:
        if room:
            self.by_room[room].setdefault(held, []).append(number)
            self.rooms |= 1 << room


def _token_counts(tokenizer_file: str | None) -> TokenCounts:
    return token_counts(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _measure(texts: pa.Array, counts: TokenCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of ids with one end id, the hashes of all words, and each text's bounds among them."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    words, bounds = span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
    tokens = np.concatenate([[0], np.cumsum(counts.of_words(data, starts, ends, words))])[bounds]
    return np.diff(tokens) + 1, words, bounds


def measured(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, source, tokens (ids of the text and one end id) and cluster (equal for equal word sequences).

    These clusters suffice for documents without near copies; ``in_groups`` gives those of others.
    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """

    def measure(batches):
        counts = _token_counts(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, 2, TOGETHER_BYTES):
                tokens, words, bounds = _measure(part.column(2), counts)
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
                sums = np.concatenate([[0], np.cumsum(mix(words + place), dtype=np.uint64)]).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(tokens, pa.int64()),
                    pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), pa.int64())],
                    names=["doc_id", "source", "tokens", "cluster"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text").mapInArrow(
        measure, "doc_id bigint, source string, tokens bigint, cluster bigint")


def in_groups(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Like ``measured``, with the groups of near duplicates as clusters.

    Rows are told apart by a hash of what they hold, so those without a doc_id or with a
    repeated one are grouped too. One pass over the texts counts their ids and sketches them.
    """

    def measure(batches):
        counts = _token_counts(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch, 3, TOGETHER_BYTES):
                tokens, words, bounds = _measure(part.column(3), counts)
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column(0), "source": part.column(1), "doc_id": part.column(2), "tokens": pa.array(tokens, pa.int64())}
                    | sketch_columns(shingles_of_words(words, bounds)))

    rows = documents.select(F.col("doc_id").cast("bigint").alias("id"), F.col("source").cast("string"),
                            F.xxhash64("doc_id", "source", "text").alias("doc_id"), "text")
    sketches = materialize(
        rows.mapInArrow(measure, f"id bigint, source string, doc_id bigint, tokens bigint, {SKETCH}"), "sketches")
    return join_groups(sketches, rows).select(F.col("id").alias("doc_id"), "source", "tokens", F.col("component_id").alias("cluster"))


def pack_sequences(documents: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents (doc_id, source, tokens, cluster) into sequences of ``capacity`` tokens.

    A document longer than a sequence is cut into full pieces and a rest. No sequence holds
    two pieces of the same source or of the same duplicate cluster; null sources and
    clusters conflict with nothing. Returns one row per piece: doc_id, piece, start (in the
    document), length, sequence_id and position (in the sequence). Every token of every
    document is placed once; a document without tokens (0 or null) has no piece.

    Documents are dealt into batches by their id and packed batch by batch, longest first.
    """
    from pyspark import TaskContext

    def pack_batch(docs: pd.DataFrame, first: int) -> tuple[pd.DataFrame, int]:
        pieces = []
        for doc_id, source, tokens, cluster in docs.itertuples(index=False):
            for piece, start in enumerate(range(0, tokens, capacity)):
                pieces.append((min(capacity, tokens - start), doc_id, piece, start, source, cluster))
        pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
        sources, clusters = bit_masks(docs["source"]), bit_masks(docs["cluster"])
        sequences, placed = Sequences(capacity), []
        for length, doc_id, piece, start, source, cluster in pieces:
            number, position = sequences.place(length, sources.get(source, 0), clusters.get(cluster, 0))
            placed.append((doc_id, piece, start, length, first + number, position))
        return pd.DataFrame(placed, columns=["doc_id", "piece", "start", "length", "sequence_id", "position"]), (
            first + sequences.count)

    def pack(batches):
        first, held, rows = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            held.append(batch.astype({"source": object, "cluster": object}).where(batch.notna(), None))
            rows += len(batch)
            if rows >= PACKED_TOGETHER:
                done, first = pack_batch(pd.concat(held), first)
                held, rows = [], 0
                yield done
        if held:
            yield pack_batch(pd.concat(held), first)[0]

    rows = documents.select(F.col("doc_id").cast("bigint"), "source", F.coalesce("tokens", F.lit(0)).alias("tokens"), "cluster")
    dealt = rows.repartition("doc_id").sortWithinPartitions("doc_id")
    return dealt.mapInPandas(pack, PACKED)
