"""Dense real-valued vectors: label means, cosine distances and cosine k-means.

An embeddings row's vector has component i = element i as a double; null elements count
as 0 and shorter vectors are padded with zeros, so the dimensions are 0 .. longest - 1.
Rows with a null embedding have no vector.

A centroid set is a relation (cluster_id, c).  It is packed into one row that every vector
is joined with, so each vector is scored against all centroids inside its own row and the
vectors are never shuffled; Spark chooses how that row travels.  Only the per-cluster sums
are shuffled, after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweave.operators.kmeans import SEED_SCALE, seeded_unit_value
from wordweave.session import materialize


def vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vec): vec as array<double> with null elements set to 0."""
    vec = F.transform(F.col("embedding"), lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    return embeddings.select("vec_id", "label", vec.alias("vec"))


def width(embeddings: DataFrame) -> int:
    """Longest vector length (0 when there are no vectors)."""
    return int(embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0)


def long_form(vecs: DataFrame, key: str) -> DataFrame:
    """(key, dim, value) for every element of every vector."""
    return vecs.where(F.col("vec").isNotNull()).select(
        key, F.posexplode("vec").alias("dim", "value")
    ).withColumn("dim", F.col("dim").cast("long"))


def sums_by(vecs: DataFrame, key: str, n_dims: int) -> DataFrame:
    """(key, dim, total, n) over all dimensions 0..n_dims-1 of the vectors in each group.

    Rows with a null key or no vector are left out; dimensions a group never reaches
    (shorter vectors) total 0.
    """
    present = vecs.where(F.col(key).isNotNull() & F.col("vec").isNotNull())
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    totals = long_form(present, key).groupBy(key, "dim").agg(F.sum("value").alias("total"))
    dims = F.sequence(F.lit(0).cast("long"), F.lit(max(n_dims, 1) - 1).cast("long"))
    grid = counts.select(key, "n", F.explode(dims).alias("dim")).where(F.lit(n_dims > 0))
    return grid.join(totals, [key, "dim"], "left").select(
        key, "dim", F.coalesce("total", F.lit(0.0)).alias("total"), "n"
    )


def dense_centroids(centroids: DataFrame, key: str) -> DataFrame:
    """Long-form centroids (key, dim, value), all dimensions present, as (cluster_id, c)."""
    cells = F.array_sort(F.collect_list(F.struct("dim", "value")))
    return centroids.groupBy(F.col(key).alias("cluster_id")).agg(cells["value"].alias("c"))


def _dot(v: Column, c: Column) -> Column:
    products = F.zip_with(v, c, lambda a, b: F.coalesce(a, F.lit(0.0)) * F.coalesce(b, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))


def with_distances(vecs: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``distances``: array<struct<cluster_id, distance>> of ``vec`` to every centroid.

    distance = 1 - dot / (|v| |c|), null when the row has no vector or a norm is 0.
    Without centroids the array is empty.
    """
    packed = centroids.agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "c", _norm(F.col("c")).alias("norm")))).alias("_centroids")
    )
    v, vnorm = F.col("vec"), F.col("_norm")
    distances = F.transform(
        "_centroids",
        lambda z: F.struct(
            z["cluster_id"].alias("cluster_id"),
            F.when(
                v.isNotNull() & (vnorm > 0) & (z["norm"] > 0),
                F.lit(1.0) - _dot(v, z["c"]) / (vnorm * z["norm"]),
            ).alias("distance"),
        ),
    )
    joined = vecs.withColumn("_norm", _norm(v)).crossJoin(packed)
    return joined.withColumn("distances", distances).drop("_centroids", "_norm")


def nearest(distances: Column) -> Column:
    """Smallest distance, ties to the lowest id, nulls never win; all null -> lowest id."""
    keyed = F.transform(
        distances,
        lambda d: F.struct(
            F.coalesce(d["distance"], F.lit(float("inf"))).alias("k"), d["cluster_id"].alias("id")
        ),
    )
    return F.array_min(keyed)["id"].cast("int")


def seeded_centroids(k: int, n_dims: int, seed: int, spark) -> DataFrame:
    """Start centroids over dimensions 0..n_dims-1, seeded as for the term k-means."""
    cells = spark.range(n_dims).select(
        F.col("id").alias("dim"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster_id")
    )
    return cells.select(
        "cluster_id",
        "dim",
        (seeded_unit_value(seed, F.col("cluster_id"), F.col("dim")) / F.lit(float(SEED_SCALE))).alias("value"),
    )


def kmeans(
    vecs: DataFrame, n_dims: int, k: int, iterations: int, seed: int, start: DataFrame | None = None
) -> DataFrame:
    """Cosine k-means with raw means; returns (vec_id, cluster_id) after a final pass.

    Starts from seeded centroids, or from ``start`` (cluster_id, c) when given.  Rows
    without a vector go to cluster 0 and never enter a mean; a cluster without members
    keeps its previous centroid.  Each round's centroids are stored before the next one.
    """
    if start is None:
        start = dense_centroids(seeded_centroids(k, n_dims, seed, vecs.sparkSession), "cluster_id")
    cents = materialize(start.select("cluster_id", "c"), "vector-centroids")
    for _ in range(iterations):
        labelled = with_distances(vecs.where(F.col("vec").isNotNull()), cents)
        labelled = labelled.select("vec", nearest(F.col("distances")).alias("cluster_id"))
        sums = sums_by(labelled, "cluster_id", n_dims)
        means = sums.select("cluster_id", "dim", (F.col("total") / F.col("n")).alias("value"))
        fresh = dense_centroids(means, "cluster_id").withColumnRenamed("c", "fresh")
        moved = cents.join(fresh, "cluster_id", "left").select("cluster_id", F.coalesce("fresh", "c").alias("c"))
        cents = materialize(moved, "vector-centroids")
    return with_distances(vecs, cents).select(
        "vec_id",
        F.when(F.col("vec").isNull(), F.lit(0)).otherwise(nearest(F.col("distances"))).cast("int").alias("cluster_id"),
    )
