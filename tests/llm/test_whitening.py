import math

import numpy as np
import pytest

from ledgerlake.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, whitened string")


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 7):
        half = rng.integers(-(10**6), 10**6, (size, size)).astype(object)
        half[:, 0] = 0 if size == 7 else half[:, 0]
        matrix = half.T @ half
        # The coefficients by the Faddeev-LeVerrier recurrence.
        want, power = [1], np.zeros((size, size), object)
        for k in range(1, size + 1):
            power = matrix @ power + want[-1] * np.array([[int(i == j) for j in range(size)] for i in range(size)], object)
            want.append(-sum((matrix @ power).diagonal()) // k)
        assert whitening.characteristic_polynomial(spark, matrix) == want


def test_largest_roots():
    polynomial = np.poly1d([1])
    for root in (7, 7, 100, 0):
        polynomial = polynomial * np.poly1d([1, -root])
    coefficients = [int(c) for c in polynomial.coeffs]
    assert whitening.roots_above(coefficients, 6) == 3 and whitening.roots_above(coefficients, 7) == 1
    assert whitening.largest_roots(coefficients, 9, 1000) == [100, 7, 7, 0]


def test_whitened_values(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 10)) @ np.diag(np.arange(10, 0, -1)) / 10
    rows, model = whitening.whiten(frame(spark, vectors.tolist()))
    rows = rows.orderBy("vec_id").collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    centred = 300 * whole - whole.sum(0)
    assert [r["deviation"] for r in rows] == (centred**2).sum(1).tolist()
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(0)) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.array([r["whitened"] for r in rows])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.allclose(model.explained, values[:1:-1] / values.sum())
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-9


def test_odd_vectors(spark):
    nan = math.nan
    vectors = [None, [], [1.0, None], [nan, 1.0], [math.inf, 1.0], [1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0], [-1.0, 2.0]]
    rows, model = whitening.whiten(frame(spark, vectors))
    found = {r["vec_id"]: r["whitened"] for r in rows.collect()}
    assert sorted(found) == [6, 7, 8, 9] and model.n == 4
    assert found[6] == [0.0, None] and abs(found[8][0]) == pytest.approx(math.sqrt(2)) and model.explained == [1.0, 0.0]
    rows, model = whitening.whiten(frame(spark, vectors[:5]))
    assert rows.count() == 0 and model is None
    rows, _ = whitening.whiten(frame(spark, [[1.0, 2.0]]))
    assert [r["whitened"] for r in rows.collect()] == [[None, None]]
