"""Embedding jobs against NumPy over small built vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordweave.operators import embeddings as em


def _table(spark):
    # Made-up embeddings: a null vector, a short vector, null elements, a zero vector.
    rows = [
        (0, [1.0, 0.0, 0.0], 0), (1, [0.9, 0.1, 0.0], 0), (2, [0.0, 1.0, 0.2], 1),
        (3, [0.1, 0.8], 1), (4, None, 1), (5, [0.0, None, 1.0], None), (6, [0.0, 0.0, 0.0], 2),
        (7, [0.2, 0.2, 0.9], 2), (8, [0.5, 0.5, 0.5], 0),
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def _centroids(spark, cents):
    return spark.createDataFrame(cents, "cluster_id int, c array<double>")


def _dense(rows, width):
    out = {}
    for vid, emb, label in rows:
        if emb is None:
            out[vid] = None
        else:
            v = np.zeros(width)
            for i, x in enumerate(emb):
                v[i] = 0.0 if x is None else float(np.float32(x))
            out[vid] = v
    return out


def test_label_means_and_distances(spark):
    table = _table(spark)
    rows = [tuple(r) for r in table.collect()]
    vecs = em.vectors(table)
    width = em.width(table)
    dense = _dense(rows, width)
    means = {}
    for label in {r[2] for r in rows if r[2] is not None}:
        members = [dense[r[0]] for r in rows if r[2] == label and dense[r[0]] is not None]
        means[label] = np.mean(members, axis=0)
    got = em.sums_by(vecs, "label", width).select("label", "dim", (F.col("total") / F.col("n")).alias("v"))
    for r in got.collect():
        assert abs(r.v - means[r.label][r.dim]) < 1e-12
    cents = _centroids(spark, sorted((k, v.tolist()) for k, v in means.items()))
    dist = em.with_distances(vecs, cents).select("vec_id", em.nearest(F.col("distances")).alias("c")).collect()
    for r in dist:
        v = dense[r.vec_id]
        if v is None or not v.any():
            assert r.c == 0
            continue
        d = [1 - v @ c / (np.linalg.norm(v) * np.linalg.norm(c)) for _, c in sorted(means.items())]
        assert r.c == int(np.argmin(d))


def test_kmeans_matches_numpy(spark):
    table = _table(spark)
    rows = [tuple(r) for r in table.collect()]
    width = em.width(table)
    dense = _dense(rows, width)
    k, iterations, seed = 3, 4, 42

    def seeded(c, d):
        return int(hashlib.md5(f"{seed}:{c}:{d}".encode()).hexdigest()[:6], 16) / 16777216

    cents = np.array([[seeded(c, d) for d in range(width)] for c in range(k)])
    ids = [r[0] for r in rows if dense[r[0]] is not None]
    x = np.array([dense[i] for i in ids])

    def assign(c):
        out = []
        for v in x:
            best, key = 0, np.inf
            for j, cj in enumerate(c):
                nv, nc = np.linalg.norm(v), np.linalg.norm(cj)
                if nv == 0 or nc == 0:
                    continue
                d = 1 - v @ cj / (nv * nc)
                if d < key:
                    best, key = j, d
            out.append(best)
        return np.array(out)

    for _ in range(iterations):
        labels = assign(cents)
        for j in range(k):
            if (labels == j).any():
                cents[j] = x[labels == j].mean(0)
    want = dict(zip(ids, assign(cents).tolist()))
    want[4] = 0
    got = {r.vec_id: r.cluster_id for r in em.kmeans(em.vectors(table), width, k, iterations, seed).collect()}
    assert got == want


@pytest.mark.parametrize(
    "iterations,labels",
    [(0, [0, 1, 1, 1]), (1, [0, 0, 1, 1]), (2, [0, 0, 1, 1])],
)
def test_point_that_moves(spark, iterations, labels):
    # The hand-traced case: vectors [1,0], [3,1], [1,3], [0,1] from centroids [1,0], [2,1].
    vecs = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [3.0, 1.0]), (2, [1.0, 3.0]), (3, [0.0, 1.0])], "vec_id long, vec array<double>"
    )
    out = em.kmeans(vecs, 2, 2, iterations, 0, start=_centroids(spark, [(0, [1.0, 0.0]), (1, [2.0, 1.0])]))
    assert [r.cluster_id for r in out.orderBy("vec_id").collect()] == labels


def test_vector_edge_cases(spark):
    # Hand-traced distance cases: ties, no shared dimension, zero vector, zero centroid.
    cases = [
        ([1.0, 1.0], [(0, [1.0, 0.0]), (1, [0.0, 1.0])], 0),
        ([1.0, 0.0], [(0, [-1.0, 0.0]), (1, [0.0, 1.0])], 1),
        ([0.0, 0.0], [(0, [1.0, 0.0]), (1, [0.0, 1.0])], 0),
        ([1.0, 0.0], [(0, [0.0, 0.0]), (1, [1.0, 1.0])], 1),
    ]
    for v, cents, want in cases:
        df = spark.createDataFrame([(0, v)], "vec_id long, vec array<double>")
        scored = em.with_distances(df, _centroids(spark, cents))
        assert scored.select(em.nearest(F.col("distances"))).first()[0] == want
    df = spark.createDataFrame([(0, [1.0, 0.0])], "vec_id long, vec array<double>")
    cents = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])]
    got = [d.distance for d in em.with_distances(df, _centroids(spark, cents)).first().distances]
    assert [round(x, 6) for x in got] == [0.0, 0.292893, 1.0, 2.0]


def test_many_wide_centroids(spark):
    # Centroid i has its only component at dimension i % 768, with a second one for i >= 768.
    dims, labels = 768, 1000
    unit = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda d: (d == F.col("id") % dims).cast("double"))
    second = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda d: (d == (F.col("id") + 1) % dims).cast("double"))
    both = F.zip_with(unit, second, lambda a, b: a + b)
    cents = spark.range(labels).select(
        F.col("id").cast("int").alias("cluster_id"), F.when(F.col("id") < dims, unit).otherwise(both).alias("c")
    )
    vecs = cents.where("cluster_id % 100 = 7").select(F.col("cluster_id").alias("vec_id"), F.col("c").alias("vec"))
    got = em.with_distances(vecs, cents).select("vec_id", em.nearest(F.col("distances")).alias("cluster_id")).collect()
    assert len(got) == 10 and all(r.vec_id == r.cluster_id for r in got)
