"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fundops.llm.bidiagonal import right_directions
from fundops.llm.whitening import whiten


@pytest.mark.parametrize("case", ["random", "graded", "equal values", "constant column", "few rows"])
def test_directions_equal_singular_vectors(case):
    random = np.random.default_rng(5)
    rows = random.normal(size=(200, 12))
    if case == "graded":
        rows *= np.logspace(0, -6, 12)
    if case == "equal values":
        rows = np.diag([3.0] * 5 + [1.0] * 7) @ np.linalg.qr(random.normal(size=(12, 12)))[0]
    if case == "constant column":
        rows[:, 3] = 0
        rows[:, 4] = rows[:, 5]
    if case == "few rows":
        rows = rows[:4]
    triangle = np.zeros((12, 12))
    r = np.linalg.qr(rows, mode="r")
    triangle[: len(r)] = r
    squares, directions = right_directions(triangle)
    expected = np.linalg.svd(rows, compute_uv=False) ** 2
    expected = expected[expected > 1e-25 * expected[0]]
    assert np.allclose(squares, expected, rtol=1e-9)
    assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-11)
    assert np.allclose(rows.T @ (rows @ directions), directions * squares, atol=1e-12 * squares[0])


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(2)
    x = np.floor(64 * random.normal(size=(90, 7)) * np.arange(1, 8)).astype(int) + 1_000_000
    x = np.concatenate([x, x[:5]])
    rows = [(None if i == 3 else i % 60, v.tolist(), "given") for i, v in enumerate(x)]
    odd = [(500, None, "given"), (501, [1, None, 3, 4, 5, 6, 7], "given")]
    found = whiten(vectors(spark, rows + odd).repartition(5), components=4).toPandas()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - x.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 4 * len(x) and set(found.n) == {len(x)} and found.identity_error.max() < 1e-9
    assert found.vec_id.isna().sum() == 4
    for component in range(4):
        part = found[found.component == component + 1]
        assert np.allclose(part.explained, values[component] / values.sum(), rtol=1e-9)
        key = lambda d, w: sorted(zip(d, np.round(np.abs(w), 7)))
        assert np.allclose(key(part.deviation, part.whitened), key(deviation, expected[:, component]), atol=1e-6)


def test_large_deviations_stay_exact_or_missing(spark):
    found = whiten(vectors(spark, [(1, [0], ""), (2, [2_000_000_000], ""), (3, [1_000_000_000], "")])).collect()
    assert {r.vec_id: r.deviation for r in found} == {1: 9 * 10**18, 2: 9 * 10**18, 3: 0}
    found = whiten(vectors(spark, [(1, [0], ""), (2, [4_000_000_000], ""), (3, [2_000_000_000], "")])).collect()
    assert {r.vec_id: r.deviation for r in found} == {1: None, 2: None, 3: 0}


def test_vectors_without_variance(spark):
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, [(1, [5, 5], ""), (2, [5, 5], "")])).count() == 0
    with pytest.raises(ValueError):
        whiten(vectors(spark, [(1, [5, 5], ""), (2, [5], "")]))
