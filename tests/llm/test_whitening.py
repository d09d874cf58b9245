"""Whitening against numpy's own eigenvalues, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wordweave.llm.whitening import count_above, leading_eigenpairs, quantise, three_diagonals, whiten


def _covariances():
    rng = np.random.default_rng(4)
    for size in (1, 2, 5, 40):
        x = rng.standard_normal((300, size)) * rng.uniform(0.01, 30, size)
        yield np.cov(x.T, bias=True).reshape(size, size)
    turn, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    # Equal and nearly equal eigenvalues, and zero ones.
    for values in ([5.0] * 4 + [2.0] * 8, [3, 3 + 1e-9, 3 + 2e-9, *[1] * 9], [7, 2, 1] + [0] * 9, np.logspace(3, -6, 12)):
        yield turn @ np.diag(np.array(values, float)) @ turn.T
    yield np.eye(6)
    yield np.diag([4.0, 0, 1, 0])


def test_leading_eigenpairs_equal_numpy():
    for v in _covariances():
        v = (v + v.T) / 2
        expected = np.linalg.eigvalsh(v)[::-1]
        for k in (1, 3, 50):
            values, vectors = leading_eigenpairs(v, k)
            assert len(values) == min(k, (expected > 1e-11 * expected[0]).sum())
            np.testing.assert_allclose(values, expected[: len(values)], rtol=1e-9, atol=1e-13 * expected[0])
            np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
            np.testing.assert_allclose(vectors @ v, values[:, None] * vectors, atol=1e-12 * expected[0])
    assert leading_eigenpairs(np.zeros((3, 3)), 2)[1].shape == (0, 3)


def test_pivots_count_the_eigenvalues():
    for v in _covariances():
        expected = np.linalg.eigvalsh(v)
        shifts = np.random.default_rng(1).uniform(-1, expected[-1] + 1, 50)
        shifts = shifts[np.abs(shifts[:, None] - expected).min(axis=1) > 1e-9]
        assert (count_above(three_diagonals(v), shifts) == (expected > shifts[:, None]).sum(axis=1)).all()


def test_whitened_rows_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((700, 10)) @ rng.standard_normal((10, 10)) + 3
    rows = [(i, [float(c) for c in v], 1, 2.0) for i, v in enumerate(x)]
    # Odd rows: null, null and non-finite entries, a repeated row, no id.
    odd = [(900, None, 1, 1.0), (901, [None] * 10, 1, 1.0), (902, [float("nan")] * 10, 1, 1.0), (903, [float("inf")] * 10, 1, 1.0), rows[5], (None, rows[6][1], 1, 1.0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int, whitened double")
    got = whiten(df.withColumn("vector", quantise("embedding")), 4).collect()
    used = [(i, [int(np.floor(64 * c)) + 1_000_000 for c in v]) for i, v, *_ in rows + odd[4:]]
    assert len(got) == len(used)
    n, sums = len(used), [sum(v[d] for _, v in used) for d in range(10)]
    centred = np.array([[(n * a - s) / n for a, s in zip(v, sums)] for _, v in used])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors.T[::-1][:4]
    by_id = {r.vec_id: r for r in got}
    for k, v in used:
        assert by_id[k].deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums))
        expected = (np.array([(n * a - s) / n for a, s in zip(v, sums)]) @ vectors.T) / np.sqrt(values)
        np.testing.assert_allclose(np.abs(by_id[k].whitened), np.abs(expected), atol=1e-9)
        np.testing.assert_allclose(by_id[k].explained, values / np.trace(centred.T @ centred / n), rtol=1e-10)
        assert by_id[k].n == n and by_id[k].identity_error < 1e-10
    white = np.array([r.whitened for r in got])
    np.testing.assert_allclose(white.T @ white / n, np.eye(4), atol=1e-10)


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, vector array<bigint>")
    assert [tuple(r) for r in whiten(df).orderBy("vec_id").collect()] == [(1, 2, 0, [], [], 0.0), (2, 2, 0, [], [], 0.0)]
    assert whiten(df.limit(0)).count() == 0 and whiten(df.where("vec_id = 1")).select(F.size("whitened")).first()[0] == 0
    padded = whiten(spark.createDataFrame([(1, [5, 6]), (2, [5]), (3, []), (4, [-5, 9])], "vec_id long, vector array<bigint>")).collect()
    assert len(padded) == 4 and all(len(r.whitened) == 2 for r in padded)
