"""Singular values and right vectors of a small square matrix through its bidiagonal form.

Householder reflections give the bidiagonal form, the shifted quotient-difference
iteration (dqds) its singular values to high relative accuracy, and a twisted
factorisation the vector of each value.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Values that agree to this share may have vectors that are not yet at right angles.
_CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``above`` and ``right`` with ``matrix = U @ bidiagonal(diagonal, above) @ right.T``."""
    a = matrix.astype(float).copy()
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift was above the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for above, following in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + above
        ratio = following / total if total else 1.0
        new_q.append(total)
        new_e.append(above * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0))
    if not scale:
        return np.zeros(len(diagonal))
    q = [max(float(x), _EPS**4) for x in (diagonal / scale) ** 2]
    e = [float(x) for x in (above / scale) ** 2]
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[: max(0, len(q) - 1)]
            continue
        # the smaller value of the last two rows, lowered until the step keeps all signs
        a, b, c = q[-2], e[-1], q[-1]
        half = (a + b + c) / 2
        shift = a * c / (half + max(half * half - a * c, 0.0) ** 0.5)
        step = None
        for share in (0.999, 0.75, 0.25):
            step = _qd_step(q, e, share * shift)
            if step:
                shifted += share * shift
                break
        q, e = step or _qd_step(q, e, 0.0)
    return np.sort(np.array(found))[::-1] * scale**2


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T @ B - value`` from both ends, and what remains where they meet at each place."""
    n, tiny = len(diagonal), _EPS**2 * max(float((diagonal**2).max()), 1e-300)
    d, l = diagonal**2, above / diagonal[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        down[i] = d[i] * l[i] / ((s[i] + d[i]) or tiny)
        s[i + 1] = down[i] * l[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / ((d[i] * l[i] ** 2 + p[i + 1]) or tiny)
        up[i] = l[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, s + p + value


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.ones(len(down) + 1)
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, len(down)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values above rounding error, largest first, and their right vectors as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(values) * _EPS) ** 2 * values.max(initial=0.0)]
    floor = _EPS**2 * max(np.abs(diagonal).max(initial=0.0), 1e-300)
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    vectors = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        down, up, left = _twisted(diagonal, above, value)
        near = vectors[:, :j][:, values[:j] - value <= _CLOSE * value]
        best, size = None, 0.0
        # equal values share a space of vectors: other twists reach those not taken yet
        for twist in np.argsort(np.abs(left), kind="stable"):
            z = _vector(down, up, int(twist))
            for _ in range(2):
                z = z - near @ (near.T @ z)
            if np.linalg.norm(z) > size:
                best, size = z / np.linalg.norm(z), np.linalg.norm(z)
            if size > 0.1:
                break
        for _ in range(2):
            best = best - near @ (near.T @ best)
            best = best / np.linalg.norm(best)
        vectors[:, j] = best
    return values, right @ vectors
