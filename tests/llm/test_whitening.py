"""Whitening against a full eigenvalue decomposition."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.llm.whitening import eigenvalues_above, leading_eigenvectors, whiten_vectors


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1, 1, 0.5], [4, 4, 4, 1, 1], [1e6, 1, 1 - 1e-12, 1e-9, 0], [0, 0, 0], [2], [5, 5 - 1e-7, 5 - 2e-7, 5 - 3e-7, 1]])
def test_leading_eigenvectors(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 4)
    assert np.allclose(found, values[:4], rtol=0, atol=1e-13 * max(values.max(), 1))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-10)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values.max(), 1))


def test_counts_of_indefinite_matrices():
    rng = np.random.default_rng(4)
    for size in (1, 2, 5, 30):
        matrix = rng.standard_normal((size, size))
        matrix += matrix.T
        np.fill_diagonal(matrix, 0)
        for shift in (-1.0, 0.0, 0.3, 2.0):
            assert eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_rows(spark):
    """Made-up vectors with copies, some of another length, and some that cannot be used."""
    rng = np.random.default_rng(5)
    base = (rng.standard_normal((300, 12)) * np.linspace(3, 0.5, 12) + 2).astype(np.float32)
    vectors = [*base.tolist(), *[base[0].tolist()] * 50, [1.0, 2.0], [3.0, 5.0], [1.0, 2.0], [7.0]]
    odd = [None, [], [None, 1.0], [float("nan")] * 12, [float("-inf"), 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").withColumn(
        "vector", F.lit("own")).repartition(4)
    got = {}
    for r in whiten_vectors(table).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    assert sorted(got) == list(range(len(vectors)))

    x = np.floor(256 * base.astype(float)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        value, axis = values[-k], axes[:, -k]
        want = (x - sums / n) @ axis / math.sqrt(value)
        rows = [got[i][k] for i in range(n)]
        have = np.array([r.whitened for r in rows])
        assert np.allclose(have, want * np.sign(want @ have), atol=1e-9)
        assert all(r.n == n and r.identity_error < 1e-9 for r in rows)
        assert np.allclose([r.explained for r in rows], value / values.sum())
        assert [r.deviation for r in rows] == [int(((n * v - sums) ** 2).sum()) for v in x]
        assert got[300][k].whitened == got[0][k].whitened
    assert sorted(got[350]) == [1, 2] and got[350][1].n == 2 and abs(got[350][1].whitened) == pytest.approx(1)
    assert got[350][2].whitened is None and got[353][1].whitened is None
    assert whiten_vectors(table.limit(0)).count() == 0


def test_very_large_components(spark):
    rows = [(1, [1e300, 1.0]), (2, [-1e300, 2.0]), (3, [1e12, 3.0]), (4, [0.0, 0.0])]
    got = whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 8 and {r.deviation for r in got} == {None}
