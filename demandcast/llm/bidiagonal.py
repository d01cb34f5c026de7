"""Singular values and right singular vectors of one small matrix by way of a bidiagonal one.

The matrix has the size of a vector's dimensions, never of a table.  `bidiagonalise` turns it into an
upper bidiagonal matrix by reflections.  `squared_singular_values` is the differential quotient-difference
algorithm with shifts (Fernando and Parlett, 1994), and `twisted_vector` gives the vector of one value
from factorisations that start at both ends and meet where the residual is smallest (Parlett and Dhillon, 1997).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v·x) has zeros behind its first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of a square matrix r = U B Vᵀ."""
    r, n = r.copy(), len(r)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k < n - 2:
            v = _reflector(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One transform that lowers all squared singular values by `shift`; d is negative if the shift was too large."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d[i + 1] = d[i] * ratio - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """All squared singular values of an upper bidiagonal matrix, the greatest first."""
    found, blocks = [], [(diagonal ** 2, upper ** 2, 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        if len(q) == 1:
            found.append(total + max(q[0], 0.0))
            continue
        split = np.flatnonzero(e <= EPS ** 2 * (total + q[1:]) + TINY)
        if len(split):
            at = int(split[-1]) + 1
            blocks += [(q[:at], e[:at - 1], total), (q[at:], e[at:], total)]
            continue
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]  # small values leave at the end
        q, e, d = _sweep(q, e, 0.0)
        # The sum of 1/d is the trace of the inverse, so that its inverse is below the smallest value.
        shift = (1 - 8 * len(q) * EPS) / np.sum(1 / d) if d.min() > TINY else 0.0
        shifted = _sweep(q, e, shift)
        if shift > 0 and shifted[2].min() >= 0:
            q, e, total = shifted[0], shifted[1], total + shift
        blocks.append((q, e, total))
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, earlier: np.ndarray) -> np.ndarray:
    """Unit vector v with BᵀB v = value · v, at right angles to the rows of `earlier`."""
    q, e, product, n = diagonal ** 2, upper ** 2, diagonal[:-1] * upper, len(diagonal)
    down, up, below, above = np.full(n, -value), np.full(n, q[-1] - value), np.empty(n - 1), np.empty(n - 1)
    least = EPS ** 2 * (q.max() + e.max(initial=0.0))  # stands for a pivot that vanishes
    for i in range(n - 1):
        pivot = q[i] + down[i]
        pivot = pivot if abs(pivot) > least else least
        below[i], down[i + 1] = product[i] / pivot, e[i] / pivot * down[i] - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + up[i + 1]
        ratio = up[i + 1] / pivot if abs(pivot) > least else 1 - e[i] / least
        pivot = pivot if abs(pivot) > least else least
        above[i], up[i] = product[i] / pivot, ratio * q[i] - value
    best = np.zeros(n)
    # With equal values the best place may give a vector that is taken already; the next ones give others.
    for place in np.argsort(np.abs(down + up + value), kind="stable"):
        v = np.zeros(n)
        v[place] = 1.0
        for i in range(place - 1, -1, -1):
            v[i] = -below[i] * v[i + 1]
        for i in range(place, n - 1):
            v[i + 1] = -above[i] * v[i]
        v /= np.linalg.norm(v)
        rest = v - earlier.T @ (earlier @ v)
        if np.linalg.norm(rest) > np.linalg.norm(best):
            best = rest
        if np.linalg.norm(best) > 0.1:
            break
    best = best / np.linalg.norm(best)
    best -= earlier.T @ (earlier @ best)
    return best / np.linalg.norm(best)


def leading_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest squared singular values of r and their right singular vectors as rows.

    Values that are zero to working precision are left out.
    """
    diagonal, upper, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    values = values[(values > 1e-24 * values[0]) & (values > 0)][:count]
    vectors = np.empty((0, len(r)))
    for value in values:
        vectors = np.vstack([vectors, twisted_vector(diagonal, upper, value, vectors)])
    return values, vectors @ right.T
