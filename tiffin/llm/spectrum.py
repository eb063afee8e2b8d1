"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The inertia of A - sI (how many pivots of its LDL' factorisation are positive) tells how
many eigenvalues lie above s. Counting at many shifts at once closes a bracket around every
leading eigenvalue; Rayleigh quotient iteration then converges cubically inside it, and two
more counts certify that the value found is the one with that number.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Halvings of a bracket before an eigenvalue is first sought in it, and after each failure.
_FIRST_HALVINGS, _MORE_HALVINGS = 20, 8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix congruent to ``matrix - sI`` for every s.

    Householder reflections keep the eigenvalues, and with them every inertia, so that the
    many factorisations below take time in proportion to the matrix's width.
    """
    a = np.array(matrix, float)
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += length if v[0] >= 0 else -length
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, the number of eigenvalues above it: positive pivots of the shifted LDL'."""
    shifts = np.asarray(shifts, float)
    tiny = _EPS * max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    above, pivot = np.zeros(shifts.shape, int), np.ones(shifts.shape)
    squares = np.concatenate([[0.0], beside ** 2])
    for d, square in zip(diagonal, squares):
        pivot = d - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    The matrix is symmetric without negative eigenvalues. Eigenvalues that cannot be told
    from zero beside the largest are left out, so a matrix of lower rank gives fewer, and a
    zero one none. Equal eigenvalues get orthogonal vectors.
    """
    n = len(matrix)
    if n == 0 or not np.any(matrix):
        return np.zeros(0), np.zeros((0, n))
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(diagonal) + np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    top = reach.max()
    precision = 8 * n * _EPS * top
    numbers = np.arange(1, min(most, n) + 1)
    low, high = np.full(len(numbers), -top - precision), np.full(len(numbers), top + precision)

    def halve(which: np.ndarray, times: int) -> None:
        for _ in range(times):
            middle = (low[which] + high[which]) / 2
            inside = count_above(diagonal, beside, middle) >= numbers[which]
            low[which] = np.where(inside, middle, low[which])
            high[which] = np.where(inside, high[which], middle)

    halve(numbers - 1, _FIRST_HALVINGS)
    values, vectors = [], np.zeros((0, n))
    start = np.random.default_rng(7)
    for i, number in enumerate(numbers.tolist()):
        while True:
            value, vector = _rayleigh(matrix, (low[i] + high[i]) / 2, vectors, start.standard_normal(n))
            either = count_above(diagonal, beside, np.array([value - precision, value + precision]))
            if either[1] < number <= either[0]:
                break
            if high[i] - low[i] <= precision:
                raise ArithmeticError(f"eigenvalue {number} was not found between {low[i]} and {high[i]}")
            halve(np.array([i]), _MORE_HALVINGS)
        if value <= n * 1e-13 * top:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, vector: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, orthogonal to the eigenvectors found so far."""
    n = len(matrix)
    scale = np.abs(matrix).max()
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(n), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + n * _EPS * scale) * np.eye(n), vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        product = matrix @ vector
        value = float(vector @ product)
        if np.linalg.norm(product - value * vector) <= 4 * n * _EPS * scale and step:
            break
        # The first steps keep the bracket's shift, so that the iteration settles inside it.
        if step:
            shift = value
    return value, vector
