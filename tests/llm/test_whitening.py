"""Whitening against numpy's eigenvectors of the whole covariance matrix. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteworks.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def grid(vectors):
    return [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in vectors]


def whole(rows):
    """Eigenvalues and vectors of the covariance, largest first."""
    x = np.array(grid(rows), np.float64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return x - x.mean(axis=0), values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("spread", [np.ones(12), np.logspace(3, -2, 12)])
def test_whitening_matches_the_covariance(spark, spread):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(700, 12)) * spread @ np.linalg.qr(r.normal(size=(12, 12)))[0]).tolist()
    odd = [None, [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] * 12]
    got = whiten(table(spark, vectors + odd)).toPandas()
    assert len(got) == 700 * 8 and set(got["n"]) == {700} and got["identity_error"].max() < 1e-9
    x, values, components = whole(vectors)
    for k, rows in got.sort_values("vec_id").groupby("component"):
        expected = x @ components[:, k - 1] / np.sqrt(values[k - 1])
        white = rows["whitened"].to_numpy()
        assert np.allclose(white * np.sign(white @ expected), expected, atol=1e-6)
        assert np.allclose(rows["explained"], values[k - 1] / values.sum(), rtol=1e-9)
    sums = [sum(c) for c in zip(*grid(vectors))]
    exact = {i: sum((700 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(grid(vectors))}
    assert {i: int(d) for i, d in zip(got["vec_id"], got["deviation"])} == exact


def test_directions_without_variance_have_no_component(spark):
    r = np.random.default_rng(5)
    vectors = [[a, 2 * a, 5.0, b] for a, b in r.integers(-9, 9, size=(50, 2)).tolist()] + [[1e200, 0.0], [], [3.0]]
    vectors = [list(map(float, v)) for v in vectors]
    got = whiten(table(spark, vectors[:50])).toPandas()
    assert set(got["component"]) == {1, 2} and got["identity_error"].max() < 1e-4
    short = whiten(table(spark, vectors)).toPandas()
    assert set(short["vec_id"]) == set(range(53)) and short["identity_error"].max() < 1e-4
    assert all(d == int(d) for d in short["deviation"])


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]])
def test_equal_vectors_return_no_rows(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_repeated_rows_all_count(spark):
    rows = table(spark, [[float(i % 3), float(i)] for i in range(9)])
    got = whiten(rows.unionByName(rows))
    assert got.count() == 36 and got.select("n").distinct().collect()[0][0] == 18
    assert got.where(F.col("whitened").isNull()).count() == 0
