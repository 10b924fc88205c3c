"""Exact whitening against plain numpy, on small vectors made up for the tests."""

import numpy as np
import pytest

from hourcast.llm import whitening as wh


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-9, 10, (7, 5))
    matrix = (half @ half.T).astype(object)  # rank 5
    polynomial = wh.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1)
    want = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    roots = wh.largest_roots(polynomial, 7)
    assert np.allclose([r / 2 ** wh.FRACTION for r in roots], want[:5]) and len(roots) == 5
    assert [wh.roots_above(polynomial, x) for x in (0, int(want[1]), int(want[0]) + 1)] == [5, 2, 0]


def test_repeated_roots():
    # (x - 3)^2 (x - 1) x
    assert [r >> wh.FRACTION for r in wh.largest_roots([0, -9, 15, -7, 1], 4)] == [3, 3, 1]
    matrix = np.diag([3, 1, 3, 0]).astype(object)
    found = wh.eigenvectors(matrix, [3 << wh.FRACTION, 3 << wh.FRACTION, 1 << wh.FRACTION])
    assert np.allclose(found @ found.T, np.eye(3), atol=1e-15)
    assert np.allclose(found @ matrix.astype(float), np.diag([3, 3, 1]) @ found, atol=1e-14)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    good = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(5, [1.0] * 6), (5, [1.0] * 6), (None, [0.5] * 6)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5),
           (905, [1.0] * 4), (906, [1e300] * 6)]
    return good, odd


def test_whitened_vectors(spark, vectors):
    good, odd = vectors
    rows = [(i, v, "clash", 3) for i, v in good + odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string, n int").repartition(5)
    got = wh.whiten(table, components=4).toPandas()
    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert sorted(got["deviation"]) == sorted(np.repeat(deviation, 4))
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    for c in range(4):
        mine = got[got["component"] == c + 1].sort_values(["deviation", "whitened"])
        sign = np.sign(np.dot(mine["whitened"], want[np.lexsort((want[:, c], deviation)), c]))
        assert np.allclose(np.sort(mine["whitened"]), np.sort(want[:, c] * sign), atol=1e-8)


def test_tables_without_variance(spark):
    for rows in ([], [(1, [2.0, 3.0])], [(1, None)], [(1, [2.0]), (2, [2.0])]):
        assert wh.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_large_entries_stay_exact():
    rows = np.floor(np.array([[2.0 ** 49, -3], [5, 2.0 ** 40]]))
    assert wh.exact_products(rows)[0, 0] == 2 ** 98 + 25
