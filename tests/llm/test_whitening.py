"""Spectrum slicing and whitening against a plain eigendecomposition; all rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tiffin.llm.spectrum import leading_eigenpairs
from tiffin.llm.whitening import whitened_components


@pytest.mark.parametrize("spectrum", [
    [5.0, 5.0, 5.0, 2.0, 2.0, 1e-3, 1e-6, 0.0, 0.0], [1.0, 1 - 1e-9, 1 - 2e-9, 0.5], [0.0, 0.0], [7.0], np.linspace(1, 9, 70)])
def test_leading_eigenpairs(spectrum):
    rng = np.random.default_rng(len(spectrum))
    turn, _ = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 6)
    want = sorted((s for s in spectrum if s > 0), reverse=True)[:6]
    assert values == pytest.approx(want, rel=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def table(spark, vectors):
    """Vectors with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")


def test_whitened_components_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(3, 0.5, 20) + 40).astype("float32").tolist()
    vectors += [vectors[0]] * 150 + [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20]
    rows = whitened_components(table(spark, vectors), 5).collect()
    x = np.floor(np.array(vectors[:450], float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    whitened = (x - sums / n) @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert len(rows) == 450 * 5
    for r in rows:
        assert (r["n"], r["deviation"]) == (n, int(((n * x[r["vec_id"]] - sums) ** 2).sum()))
        assert abs(r["whitened"]) == pytest.approx(abs(whitened[r["vec_id"], r["component"] - 1]), abs=1e-8)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum()) and r["identity_error"] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert whitened_components(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitened_components(table(spark, [None, [float("nan")]])).count() == 0
    assert whitened_components(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    line = whitened_components(table(spark, [[1.0, 0.0], [2.0], [], [4.0, 0.0]])).collect()
    assert {r["component"] for r in line} == {1} and len(line) == 4 and line[0]["explained"] == pytest.approx(1)


def test_deviations_beyond_64_bits_are_null(spark):
    found = {r["vec_id"]: r["deviation"] for r in whitened_components(table(spark, [[1e20, 0.0], [0.0, 1.0], [3.0, 1.0]])).collect()}
    assert found[0] is None
