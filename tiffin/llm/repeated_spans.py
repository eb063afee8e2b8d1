"""Removal of long passages that occur anywhere else in the corpus, by a distributed suffix sort.

Every stretch of ``length`` bytes has an anchor: of all its shorter stretches, the one whose
hash is smallest. Equal stretches have equal anchors, so suffixes are dealt out by anchor and
each task sorts the few that may have equals (``tiffin.llm.suffix_sort``). Neighbouring
suffixes with one anchor form a run, and equal runs count as one, so that thousands of copies
of a text cost no more than two.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tiffin.llm.suffix_sort import PrefixHashes, repeated
from tiffin.llm.words import mix, text_bytes, text_slices
from tiffin.session import materialize

SPAN_BYTES = 200
#: Anchors with more different runs than this are too many for one sort; their suffixes are counted instead.
SORTED_TOGETHER = 4096
_SORT_BYTES = 1 << 20
_BLOCK_BITS = 20
_SLICE_BYTES = 1 << 22
#: The filter of shared anchors has this many bits (16 MB) for any corpus.
_FILTER_BITS = 27

_RUN = "at int, starts int, lead int, anchor bigint, print bigint"
_RUNS = "doc bigint, text_key bigint, " + ", ".join(f"{c.split()[0]} array<{c.split()[1]}>" for c in _RUN.split(", "))


def find_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of suffixes with a common anchor in texts that lie one after another.

    Returns for each run its text, first suffix, number of suffixes, the distance from the
    first one to the anchor, the anchor's hash, and a hash of all bytes that the run covers.
    """
    short = (length + 1) // 2
    hashes = PrefixHashes(data)
    at = mix(hashes.of_all(short))
    low = np.uint64((1 << _BLOCK_BITS) - 1)
    least, reach = (at & ~low) | np.arange(len(at), dtype=np.uint64), 1
    while reach < length - short + 1:
        step = min(reach, length - short + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    whole = np.arange(len(anchor)) + length <= bounds[1:][text]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    starts = np.diff(first, append=len(anchor))
    first, starts = first[whole[first]], starts[whole[first]]
    lead = anchor[first] - first
    covered = mix(hashes.of(first, starts + length - 1) + mix(lead.astype(np.uint64) + np.uint64(1)))
    return text[first], first - bounds[text[first]], starts, lead, at[anchor[first]], covered


def _blocks(bounds: np.ndarray, length: int):
    """Stretches of texts, (first text, end text, first byte, end byte), small enough for ``find_runs``."""
    most, i = 1 << (_BLOCK_BITS - 1), 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
        start, end = int(bounds[i]), int(bounds[j])
        while end - start > most + length:
            yield i, j, start, start + most + length - 1
            start += most
        yield i, j, start, end
        i = j


def text_runs(documents: DataFrame, length: int) -> DataFrame:
    """One row per text with all its runs, as lists."""

    def run(batches):
        for whole in batches:
            for batch in text_slices(whole, 2, _SLICE_BYTES):
                data, bounds = text_bytes(batch.column(2))
                parts = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2]
                for i, j, start, end in _blocks(bounds, length):
                    if end - start >= length:
                        text, at, *rest = find_runs(data[start:end], np.clip(bounds[i:j + 1], start, end) - start, length)
                        parts.append([text + i, at + np.maximum(start - bounds[i + text], 0), *rest])
                text, at, starts, lead, anchor, covered = map(np.concatenate, zip(*parts))
                ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
                columns = [*(pa.array(c, pa.int32()) for c in (at, starts, lead)),
                           *(pa.array(c.view(np.int64)) for c in (anchor, covered))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *(pa.ListArray.from_arrays(ends, c) for c in columns)],
                    names=["doc", "text_key", "at", "starts", "lead", "anchor", "print"])

    return documents.select("doc", "text_key", "text").mapInArrow(run, _RUNS)


def _anchor_filter(spark: SparkSession, shared: DataFrame):
    """A bitmap that holds every shared anchor's lowest bits, for tasks to skip most others."""
    low = F.pmod("anchor", F.lit(1 << _FILTER_BITS)) + 1
    parts = (shared.groupBy(F.bitmap_bucket_number(low).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")).collect())
    held = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for bucket, bits in parts:
        held[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return spark.sparkContext.broadcast(held)


def _candidates(runs: DataFrame, shared: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once, as rows, with ``settled`` from ``shared``."""
    known = _anchor_filter(runs.sparkSession, shared)

    def run(batches):
        for batch in batches:
            lists = [batch.column(i) for i in range(2, 7)]
            sizes = np.diff(lists[0].offsets.to_numpy())
            values = [c.flatten() for c in lists]
            low = values[3].to_numpy() & ((1 << _FILTER_BITS) - 1)
            keep = pa.array((known.value[low >> 3] >> (low & 7).astype(np.uint8) & 1).astype(bool))
            owner = pa.array(np.repeat(np.arange(batch.num_rows), sizes)).filter(keep)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(owner) for i in (0, 1)), *(v.filter(keep) for v in values)],
                names=["doc", "text_key", "at", "starts", "lead", "anchor", "print"])

    return runs.mapInArrow(run, f"doc bigint, text_key bigint, {_RUN}").join(shared, "anchor")


def _pieces(documents: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The bytes that each run in question covers, from the one text that stands for it."""
    wanted = open_runs.groupBy("run.doc", "run.text_key").agg(
        F.collect_list(F.struct("anchor", "print", "run.at", "run.starts", "run.lead")).alias("wanted"))
    texts = documents.join(wanted, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"]).select("text", "wanted")

    def run(batches):
        for whole in batches:
            for batch in text_slices(whole, 0, _SLICE_BYTES):
                data, bounds = text_bytes(batch.column(0))
                held, ends = batch.column(1).flatten(), batch.column(1).offsets.to_numpy()
                anchor, covered, at, starts, lead = (held.field(i) for i in range(5))
                first = at.to_numpy() + np.repeat(bounds[:-1], np.diff(ends))
                last = first + starts.to_numpy() + length - 1
                view = memoryview(data)
                cut = [bytes(view[a:b]) for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays([anchor, covered, starts, lead, pa.array(cut, pa.binary())],
                                                 names=["anchor", "print", "starts", "lead", "piece"])

    return texts.mapInArrow(run, "anchor bigint, print bigint, starts int, lead int, piece binary")


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of a batch of pieces: the pieces' bytes, and each suffix's start in them,
    piece, number in the piece and distance to the anchor."""
    pieces = batch.column("piece")
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    begin = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces)].astype(np.int64)
    starts, lead = batch.column("starts").to_numpy(), batch.column("lead").to_numpy()
    piece = np.repeat(np.arange(len(starts)), starts)
    number = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
    return data[:begin[-1] + len(pieces[-1].as_py())], begin[piece] + number, piece, number, lead[piece] - number


_MARKED = "anchor bigint, print bigint, marked array<int>"


def _sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """For every run, the numbers of its suffixes that another run repeats: one sort for many anchors."""

    def sort(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        data, start, piece, number, distance = _suffixes(batch)
        _, anchor = np.unique(batch.column("anchor").to_numpy(), return_inverse=True)
        found = repeated(data, start, anchor[piece] * length + distance, length)
        ends = np.searchsorted(piece[found], np.arange(batch.num_rows + 1))
        marked = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number[found], pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column("anchor"), batch.column("print"), marked],
                                          names=["anchor", "print", "marked"])

    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            edges = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), batch.num_rows]
            sizes = np.cumsum([0, *(len(p) for p in batch.column("piece").to_pylist())])
            begin = 0
            for a in edges[:-1]:
                # Pieces of one anchor stay together; others may go to the next sort.
                if size + sizes[a] - sizes[begin] >= _SORT_BYTES and (a or last != anchors[0]):
                    yield sort([*held, batch.slice(begin, a - begin)] if a > begin else held)
                    held, size, begin = [], 0, a
            if batch.num_rows:
                held.append(batch.slice(begin))
                size, last = size + int(sizes[-1] - sizes[begin]), anchors[-1]
        if held:
            yield sort(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, _MARKED)


def _count_suffixes(pieces: DataFrame, length: int) -> DataFrame:
    """As ``_sort_pieces``, for anchors with any number of runs: equal suffixes are counted by hash."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                data, start, piece, number, _ = _suffixes(batch)
                hashes = mix(PrefixHashes(data).of(start, length)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(piece)) for c in ("anchor", "print")), pa.array(number, pa.int32()),
                     pa.array(hashes)], names=["anchor", "print", "number", "suffix"])

    suffixes = materialize(pieces.mapInArrow(run, "anchor bigint, print bigint, number int, suffix bigint"), "suffixes")
    often = suffixes.groupBy("anchor", "suffix").count().where("count > 1").drop("count")
    return (suffixes.join(often, ["anchor", "suffix"]).groupBy("anchor", "print")
            .agg(F.array_sort(F.collect_list("number")).alias("marked")))


def repeated_spans(documents: DataFrame, length: int = SPAN_BYTES, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Where texts hold ``length`` bytes that also start anywhere else: doc, text_key, spans.

    ``documents`` has doc, text_key and text, and rows that agree in the first two have equal
    texts. ``spans`` lists (first byte, end byte) and may overlap; texts without any have no row.
    """
    runs = materialize(text_runs(documents, length), "text_runs")
    anchors = runs.select(F.explode(F.arrays_zip("anchor", "print")).alias("run")).groupBy("run.anchor").agg(
        F.count("*").alias("times"), F.min("run.print").alias("least"), F.max("run.print").alias("most"))
    shared = materialize(anchors.where("times > 1").select("anchor", F.expr("least = most").alias("settled")), "shared_anchors")
    runs = materialize(_candidates(runs, shared), "shared_runs")

    # Runs that are equal throughout are settled; for the others, one text stands for each.
    classes = materialize(
        runs.where("NOT settled").groupBy("anchor", "print")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc", "text_key", "at", "starts", "lead")).alias("run")), "runs_in_question")
    crowded = classes.groupBy("anchor").count().where(F.col("count") > sorted_together).select("anchor")
    pieces = materialize(_pieces(documents, classes, length), "pieces")
    few = _sort_pieces(pieces.join(crowded, "anchor", "left_anti"), length)
    many = _count_suffixes(pieces.join(crowded, "anchor", "left_semi"), length)
    marked = materialize(few.unionByName(many).join(classes.select("anchor", "print", "copies"), ["anchor", "print"], "right"), "marked")

    settled = runs.where("settled").select("doc", "text_key", "at", "starts")
    copied = F.col("copies") > 1
    numbers = F.when(copied, F.array(F.lit(0))).otherwise(F.col("marked"))
    found = (runs.where("NOT settled").join(marked, ["anchor", "print"])
             .select("doc", "text_key", "at", F.when(copied, F.col("starts")).otherwise(F.lit(1)).alias("starts"),
                     F.explode(numbers).alias("number"))
             .select("doc", "text_key", (F.col("at") + F.col("number")).alias("at"), "starts"))
    return settled.unionByName(found).groupBy("doc", "text_key").agg(
        F.collect_list(F.struct("at", (F.col("at") + F.col("starts") + (length - 1)).alias("end"))).alias("spans"))


def joined_spans(first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))[:len(first)]
    return list(zip(first[new].tolist(), reach[np.append(new[1:], len(first)) - 1].tolist())) if len(first) else []


def remove_repeats(documents: DataFrame, length: int = SPAN_BYTES, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Take every passage out of the texts that occurs more than once in the corpus.

    A byte goes if it lies in ``length`` bytes of UTF-8 that also start elsewhere, in the same
    text or another one; texts are judged as they came in, so all copies of a passage go.
    ``documents`` has doc_id and text; other columns are ignored. Returns doc_id, n_bytes,
    spans (first and end byte of what went, in order) and kept (the remaining bytes, which may
    begin or end within a character). Every row has a result: null and empty texts have no
    bytes, rows with a repeated or null doc_id are judged like others, and an empty table
    gives no rows.
    """
    keyed = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc"),
                             F.xxhash64("text").alias("text_key"), "text")
    spans = repeated_spans(keyed, length, sorted_together)

    def run(batches):
        for whole in batches:
            for batch in text_slices(whole, 1, _SLICE_BYTES):
                data, bounds = text_bytes(batch.column(1))
                kept, removed = [], []
                for start, end, found in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column(2)):
                    inner = found.values
                    gone = [] if inner is None else joined_spans(*(inner.field(i).to_numpy() for i in (0, 1)))
                    edges = [0, *(edge for span in gone for edge in span), end - start]
                    kept.append(b"".join(data[start + a:start + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "end": b} for a, b in gone])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.diff(bounds)),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return keyed.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
