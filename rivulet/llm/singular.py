"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to two diagonals.  The qd transform with shifts
then finds all singular values to high relative accuracy, and a factorisation twisted at the
best row gives each wanted vector directly.  Where several values are equal to the last
digits, inverse iteration separates their vectors.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
#: Off-diagonal entries of a qd array below this part of their neighbours have converged.
CONVERGED = (100 * EPS) ** 2


def reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis, and that multiple."""
    norm = float(np.linalg.norm(x))
    if norm == 0.0:
        return np.zeros_like(x), 0.0
    end = -math.copysign(norm, x[0])
    u = x.copy()
    u[0] -= end
    return u / np.linalg.norm(u), end


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, upper diagonal and the reflections from the right."""
    a, size = matrix.astype(float), len(matrix)
    diagonal, upper, right = np.zeros(size), np.zeros(max(size - 1, 0)), []
    for k in range(size):
        u, diagonal[k] = reflector(a[k:, k])
        a[k:, k + 1:] -= 2.0 * np.outer(u, u @ a[k:, k + 1:])
        if k + 1 < size:
            v, upper[k] = reflector(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2.0 * np.outer(a[k + 1:, k + 1:] @ v, v)
            right.append(v)
    return diagonal, upper, right


def qd_transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One step of the qd transform with a shift; the last list holds its pivots."""
    new_q, new_e, pivots, d = [], [], [], q[0] - shift
    for own_e, next_q in zip(e, q[1:]):
        pivots.append(d)
        new_q.append(d + own_e)
        ratio = next_q / new_q[-1] if new_q[-1] else 0.0
        new_e.append(own_e * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, pivots + [d]


def squared_singular_values(q: list[float], e: list[float]) -> list[float]:
    """Squares of the singular values, from the squares of both diagonals, in no order."""
    found, blocks = [], [(q, e, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        cut = next((k for k, x in enumerate(e) if x <= CONVERGED * (moved + q[k + 1])), None)
        if len(q) == 1:
            found.append(moved + max(q[0], 0.0))
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], moved), (q[cut + 1:], e[cut + 1:], moved)]
        else:
            # Without a shift the pivots are the inverse diagonal of the inverse matrix, so
            # one over their inverses' sum is a safe shift: no value is smaller.
            q, e, pivots = qd_transform(q, e, 0.0)
            shift = (1 - len(q) * EPS) / sum(1 / d for d in pivots) if min(pivots) > 0.0 else 0.0
            shifted = qd_transform(q, e, shift)
            if shift and min(shifted[2]) >= 0.0:
                q, e, moved = shifted[0], shifted[1], moved + shift
            blocks.append((q, e, moved))
    return found


def orthogonal(z: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``z`` without its part along ``others``, at unit length."""
    for _ in range(2):
        for v in others:
            z = z - (v @ z) * v
        z = z / np.linalg.norm(z)
    return z


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal block for a squared singular value."""
    size, q, e, ab = len(a), a * a, b * b, a[:-1] * b
    tiny = EPS * EPS * max(float(q.max()), value)
    z = np.ones(size)
    for _ in range(2):  # the second pass uses the value corrected by the first
        down, up, low, high = np.empty(size), np.empty(size), np.empty(size - 1), np.empty(size - 1)
        down[0], up[-1] = -value, q[-1] - value
        for k in range(size - 1):
            pivot = down[k] + q[k] or tiny
            low[k], down[k + 1] = ab[k] / pivot, e[k] / pivot * down[k] - value
        for k in range(size - 2, -1, -1):
            pivot = e[k] + up[k + 1] or tiny
            high[k], up[k] = ab[k] / pivot, q[k] / pivot * up[k + 1] - value
        gamma = down + up + value
        twist = int(np.argmin(np.abs(gamma)))
        z = np.ones(size)
        for k in range(twist - 1, -1, -1):
            z[k] = -low[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -high[k] * z[k]
        value += float(gamma[twist] / (z @ z))
    return z / np.linalg.norm(z)


def block_vector(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """As ``twisted_vector``, and orthogonal to the vectors already found in the block."""
    upper = np.diag(a) + np.diag(b, 1)
    product = upper.T @ upper
    norm = float(np.abs(product).max())

    def fits(z: np.ndarray) -> bool:
        return float(np.linalg.norm(product @ z - value * z)) <= 100 * len(a) * EPS * norm

    with np.errstate(all="ignore"):
        z = orthogonal(twisted_vector(a, b, value), others)
    if fits(z):
        return z
    z = orthogonal(np.random.default_rng(len(others)).normal(size=len(a)), others)
    shifted = product - (value + 4 * EPS * norm) * np.eye(len(a))
    for _ in range(4):
        z = orthogonal(np.linalg.solve(shifted, z), others)
    return z


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` singular values, falling, and their right vectors as columns.

    Values that rounding can't tell from zero are left out.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).max()) if size else 0.0
    if scale == 0.0:
        return np.zeros(0), np.zeros((size, 0))
    a, b, right = bidiagonal(matrix / scale)
    norm = max(float(np.abs(a).max()), float(np.abs(b).max()) if size > 1 else 0.0)
    a = np.where(np.abs(a) < EPS * EPS * norm, EPS * EPS * norm, a)
    # Smaller entries are below the reflections' own rounding.
    starts = [0, *[k + 1 for k in range(size - 1) if abs(b[k]) <= 10 * size * EPS * norm], size]
    values = []
    for lo, hi in zip(starts, starts[1:]):
        values += [(value, lo, hi) for value in squared_singular_values(
            (a[lo:hi] ** 2).tolist(), (b[lo:hi - 1] ** 2).tolist())]
    values.sort(reverse=True)
    least = (10 * size * EPS) ** 2 * values[0][0]
    wanted = [v for v in values[:count] if v[0] > least]
    vectors: list[np.ndarray] = []
    for k, (value, lo, hi) in enumerate(wanted):
        same = [v[lo:hi] for v, (_, own, _) in zip(vectors, wanted[:k]) if own == lo]
        vector = np.zeros(size)
        vector[lo:hi] = block_vector(a[lo:hi], b[lo:hi - 1], value, same)
        vectors.append(vector)
    directions = np.array(vectors).T
    for k in range(len(right) - 1, -1, -1):
        directions[k + 1:] -= 2.0 * np.outer(right[k], right[k] @ directions[k + 1:])
    return np.sqrt([value for value, *_ in wanted]) * scale, directions
