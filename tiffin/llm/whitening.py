"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Spark counts each distinct vector once and adds up means and covariances; only one matrix of
(dimensions x dimensions) reaches the driver, where its leading eigenpairs are found by
spectrum slicing (see ``tiffin.llm.spectrum``). Projecting the vectors is again a Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tiffin.llm.spectrum import leading_eigenpairs
from tiffin.session import materialize

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
#: Components are held within this, so that whole numbers stay exact in 64 bits.
_LARGEST = float(1 << 61)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, with floor(SCALE * c) + OFFSET for every component c.

    Vectors that are null or hold null or non-finite components are left out.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def whole(c):
        return F.floor(F.least(F.greatest(c.cast("double") * SCALE, F.lit(-_LARGEST)), F.lit(_LARGEST))) + OFFSET

    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("bigint"), F.transform("embedding", whole).alias("x"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter vectors count as ending in zero components."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.full((len(lengths), width), OFFSET)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``count`` distinct vectors with these sums, and the components found."""

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / count, where nothing is rounded before the difference is taken."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        part = np.array([s % self.count / self.count for s in self.sums])
        return (x - whole) - part

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of every row of x."""
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (count * x - sums)^2 for every row of x."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count for s in self.sums], np.int64)
        near = x - whole
        largest = (int(np.abs(near).max(initial=0)) + 1) * self.count
        if largest ** 2 * max(1, x.shape[1]) < 1 << 63:
            return np.sum((near * self.count - rest) ** 2, axis=1).tolist()
        return [sum((self.count * int(a) - s) ** 2 for a, s in zip(row, self.sums)) for row in x]


def _added(distinct: DataFrame, width: int, part) -> np.ndarray:
    """The sum over all rows of ``part(matrix of rows)``, a matrix with ``width`` columns.

    Every task sends one matrix, row by row, and Spark adds them up, so that the driver
    receives a single matrix however many tasks there are.
    """

    def run(batches):
        total = None
        for batch in batches:
            found = part(_rows(batch.column(0), width))
            total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel(), pa.float64())],
                names=["i", "j", "value"])

    added = distinct.select("x").mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value"))
    rows = added.collect()
    total = np.zeros((max((r[0] for r in rows), default=-1) + 1, width))
    for i, j, value in rows:
        total[i, j] = value
    return total


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """Fit a whitening to the distinct vectors of ``x``, and measure it on them.

    Returns the whitening and the largest absolute entry of the whitened vectors' covariance
    minus the identity. Without any vector there is no whitening; vectors without variance
    give one without components. Covariances have the divisor n and are centred first.
    """
    distinct = materialize(vectors.select("x").distinct(), "distinct_vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not count:
        return None, 0.0
    sums = {at: int(total) + (count - held) * OFFSET for at, total, held in distinct
            .select(F.posexplode("x").alias("at", "value")).groupBy("at")
            .agg(F.sum(F.col("value").cast("decimal(20,0)")), F.count("*")).collect()}
    plain = Whitening(count, tuple(sums[i] for i in range(width)), np.ones(width), np.eye(width), 0.0)

    def squares(x):
        rows = plain.centred(x)
        return rows.T @ rows

    covariance = _added(distinct, width, squares) / count
    variances, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    fitted = Whitening(count, plain.sums, variances, directions, float(np.trace(covariance)))
    if not len(variances):
        return fitted, 0.0

    def whitened_squares(x):
        rows = fitted.apply(x)
        found = np.zeros((len(variances), width))
        found[:, :len(variances)] = rows.T @ rows
        return found

    whitened = _added(distinct, width, whitened_squares)[:, :len(variances)] / count
    return fitted, float(np.abs(whitened - np.eye(len(variances))).max())


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Every vector's deviation and list of whitened components: vec_id, deviation, whitened.

    A deviation too large for 64 bits is null.
    """
    schema = "vec_id bigint, deviation bigint, whitened array<double>"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            x = _rows(batch.column(1), len(fitted.sums))
            found = fitted.apply(x)
            bounds = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
            deviations = [d if d < 1 << 63 else None for d in fitted.deviations(x)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(deviations, pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.ravel(), pa.float64()))],
                names=["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(run, schema)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit a whitening to the table and give one row per vector and component.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns vec_id,
    component (from 1), n (distinct vectors), deviation, whitened, explained (the component's
    part of all variance) and identity_error (see ``fit_whitening``). Null vectors and those
    with null or non-finite entries have no rows; repeated rows all stay, but count once in
    the fit. An empty table, or one whose vectors are all equal, gives no rows.
    """
    whole = whole_vectors(vectors)
    fitted, error = fit_whitening(whole, components)
    explained = [] if fitted is None else (fitted.variances / (fitted.total_variance or 1.0)).tolist()
    rows = whiten(whole, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, explained)) if explained else F.array(F.lit(0.0))
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.count if fitted else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
