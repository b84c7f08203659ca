"""Whitening against numpy's eigenvectors, and exact polynomials against known ones. Vectors are made up."""

import math

import numpy as np
import pytest

from grantlens.llm import exact_roots
from grantlens.llm.whitening import fit, polynomial, whiten_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0)
                                  for i, v in enumerate(rows)], VECTORS)


def check(spark, vectors, usable):
    x = np.floor(1024 * np.array([np.float32(vectors[i]).astype(float) for i in usable])) + 100_000
    n, apart = len(x), x - x.mean(axis=0)
    covariance = apart.T @ apart / n
    values, directions = np.linalg.eigh(covariance)
    rows = whiten_vectors(table(spark, vectors)).collect()
    shown = min(8, x.shape[1])
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c + 1) for i in usable for c in range(shown)]
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    for row in rows:
        i, c = usable.index(row.vec_id), row.component
        expected = apart[i] @ directions[:, -c] / math.sqrt(values[-c])
        assert abs(abs(row.whitened) - abs(expected)) < 1e-6 and row.n == n
        assert row.deviation == sum((n * v - s) ** 2 for v, s in zip(whole[i], sums))
        assert row.explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_whole_table_equals_numpy(spark):
    rng = np.random.default_rng(3)
    check(spark, (rng.normal(size=(300, 12)) * np.linspace(0.1, 3, 12)).tolist(), list(range(300)))


def test_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(40, 3)).tolist()
    odd = [None, [], [1, None, 2], [1, math.nan, 2], [1, math.inf, 2], [1, 2], [1e30, 1, 1]]
    check(spark, good + odd + good[:5], [*range(40), *range(47, 52)])


def test_no_vectors_and_no_variance(spark):
    assert whiten_vectors(table(spark, [None, []])).count() == 0
    assert whiten_vectors(table(spark, [])).count() == 0
    rows = whiten_vectors(table(spark, [[1, 2]] * 3)).collect()
    assert len(rows) == 6 and {(r.whitened, r.deviation, r.explained, r.identity_error) for r in rows} == {(None, 0, 0.0, None)}


def test_equal_variances_still_give_a_whitening(spark):
    corners = [[x, y, z, 0] for x in (0, 1) for y in (0, 1) for z in (0, 1)]
    model = fit(table(spark, corners))
    assert model.variances[:3] == pytest.approx([1024**2 / 4] * 3) and model.variances[3] == 0
    assert model.identity_error < 1e-12


def test_polynomials_and_roots_are_exact(spark):
    basis = np.array([[1, 2, 0, 1], [0, 1, 3, 1], [2, 0, 1, 5], [1, 1, 1, 1]], object)
    matrix = basis.T @ basis * 10**30
    power, coefficients = np.eye(4, dtype=object) * 1, [1]
    for k in range(1, 5):  # Faddeev-LeVerrier
        power = matrix @ power
        coefficients.append(-int(np.trace(power)) // k)
        power = power + coefficients[-1] * np.eye(4, dtype=object).astype(int).astype(object)
    assert polynomial(spark, matrix) == coefficients[::-1]
    # (x - 1)(x - 2)^2(x - 10^9)
    poly = np.array([1], object)
    for root in (1, 2, 2, 10**9):
        poly = np.concatenate([[0], poly]) - root * np.concatenate([poly, [0]])
    roots = exact_roots.Roots([int(c) for c in poly])
    one = 1 << exact_roots.PLACES
    assert [roots.scaled(r) for r in (1, 2, 3, 4)] == [10**9 * one, 2 * one, 2 * one, one]
