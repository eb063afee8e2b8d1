"""Exact top-k search over integer vectors by blocked matrix products.

Every query meets every candidate. Both travel as small matrices: candidates are dealt into
groups, queries into blocks, and each group is multiplied with each block in a task of its own,
which passes on only every query's k best of the group. A block holds many queries, so that
candidates are seldom sent out more than once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Bytes of the vectors in one row, in one block of queries and in one group of candidates.
TILE_BYTES, BLOCK_BYTES, GROUP_BYTES = 1 << 18, 1 << 23, 1 << 25
#: Scores looked at together.
SCORES = 1 << 21
_LONG = 1 << 63


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones count as ending in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return out


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows, held within 64 bits."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width], other[:, :width]
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * max(width, 1) < 2 ** 53:
        return (one @ other.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(one).dot(exact(other).T), 1 - _LONG, _LONG - 1).astype(np.int64)


def _floor(x: Column) -> Column:
    """Floor that stays a double: numbers from 2^52 on are whole already and may not fit a long."""
    return F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and floor(scale * x) of every component x; vectors that are null or hold null
    or non-finite components are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: _floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("bigint"), whole.alias("vector"))


class _Best:
    """The k best candidates so far of every query in a block: highest scores first, then smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.held, self.waiting, self.n_waiting = [np.zeros(0, np.int64)] * 3, [], 0
        # The k-th best, which others must beat.
        self.low = np.full(len(ids), -_LONG, np.int64)
        self.last = np.full(len(ids), _LONG - 1, np.int64)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # The first candidates are all among the best so far, so only few are looked at together.
        start, size = 0, len(ids) if len(self.held[0]) else 4 * self.k
        while start < len(ids):
            part = slice(start, start + max(1, min(size, SCORES // len(self.ids))))
            scores = inner_products(self.vectors, vectors[part])
            query, at = np.nonzero(scores >= self.low[:, None])
            score, found = scores[query, at], ids[part][at]
            new = (found != self.ids[query]) & ((score > self.low[query]) | (found < self.last[query]))
            self.waiting.append([query[new], score[new], found[new]])
            self.n_waiting += int(new.sum())
            if self.n_waiting > len(self.held[0]):
                self.sort_in()
            start, size = part.stop, 2 * size

    def sort_in(self) -> None:
        query, score, found = map(np.concatenate, zip(self.held, *self.waiting))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.held, self.waiting, self.n_waiting = [x[place < self.k] for x in (query, score, found)], [], 0
        full = place == self.k - 1
        self.low[query[full]], self.last[query[full]] = score[full], found[full]


def _tiles(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, vector) as matrices, in single precision where that holds them exactly."""

    def pack(batches):
        for batch in batches:
            step = max(1, TILE_BYTES // (8 * max(1, pc.max(pc.list_value_length(batch.column(1))).as_py() or 0)))
            for start in range(0, batch.num_rows, step):
                ids, vectors = (column.slice(start, step) for column in batch.columns)
                matrix = _matrix(vectors)
                single = matrix.astype(np.float32)
                exact = bool((single == matrix).all())
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([ids], pa.list_(pa.int64())), "width": pa.array([matrix.shape[1]], pa.int32()),
                    "single": [exact], "matrix": [(single if exact else matrix).tobytes()]})

    return (vectors.where("vec_id IS NOT NULL").select("vec_id", "vector")
            .mapInArrow(pack, "ids array<bigint>, width int, single boolean, matrix binary"))


def _unpacked(tiles: pa.Table):
    for ids, width, single, matrix in zip(*(tiles.column(n) for n in ("ids", "width", "single", "matrix"))):
        ids = ids.values.to_numpy()
        numbers = np.frombuffer(matrix.as_buffer(), np.float32 if single.as_py() else np.float64)
        yield ids, numbers.reshape(len(ids), width.as_py()).astype(np.float64)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables have vec_id and vector (whole numbers as doubles); rows without vec_id take no
    part. A query's own id is no candidate of it. Ties go to the smaller vec_id. Returns
    query_id, rank (from 1), vec_id and score; a query without candidates has no rows. Scores
    beyond 64 bits are held at the limit.
    """
    size = F.coalesce(F.sum(F.size("vector").cast("bigint") * 8), F.lit(0))
    asked_bytes, bytes_ = (table.agg(size).first()[0] for table in (queries, candidates))
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, math.ceil(asked_bytes / BLOCK_BYTES))
    groups = max(1, math.ceil(bytes_ / GROUP_BYTES), min(math.ceil(tasks / blocks), math.ceil(bytes_ / TILE_BYTES)))

    def dealt(tiles: DataFrame, into: str, parts: int, every: str, others: int) -> DataFrame:
        """Tiles in turn to one of the parts ``into``, for each of the others in ``every``."""
        return (tiles.withColumn(into, F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int"))
                .withColumn(every, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    asked = dealt(_tiles(queries), "block", blocks, "group", groups).withColumn("asked", F.lit(True))
    met = dealt(_tiles(candidates), "group", groups, "block", blocks).withColumn("asked", F.lit(False))

    def search(tiles: pa.Table) -> pa.Table:
        is_asked = tiles.column("asked")
        block, group = list(_unpacked(tiles.filter(is_asked))), tiles.filter(pc.invert(is_asked))
        width = max((vectors.shape[1] for _, vectors in block), default=0)
        found = _Best(np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in block)]),
                      np.concatenate([np.zeros((0, width)), *(np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in block)]), k)
        if block:
            for ids, vectors in _unpacked(group):
                found.meet(ids, vectors)
            found.sort_in()
        query, score, ids = found.held
        return pa.table({"query_id": found.ids[query], "vec_id": ids, "score": score})

    best = asked.unionByName(met).groupBy("block", "group").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
