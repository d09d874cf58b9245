"""Jobs over the ``embeddings`` table (vec_id, embedding array<float>, label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.operators import embeddings as em
from wordweave.session import read_table


def _vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    table = read_table(spark, folder, "embeddings")
    return em.vectors(table), em.width(table)


def vector_sum_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum and member count of each label's vectors."""
    vecs, n_dims = _vectors(spark, folder)
    return em.sums_by(vecs, "label", n_dims).select("label", "dim", "total", "n")


def label_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vector of each label (unnormalised), one row per label and dimension."""
    vecs, n_dims = _vectors(spark, folder)
    sums = em.sums_by(vecs, "label", n_dims)
    return sums.select("label", "dim", "n", (F.col("total") / F.col("n")).alias("value"))


def _with_label_distances(spark: SparkSession, folder: str) -> DataFrame:
    vecs, _ = _vectors(spark, folder)
    means = em.dense_centroids(label_means(spark, folder), "label")
    return em.with_distances(vecs, means)


def cosine_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine distance from every embedding to every label mean."""
    return _with_label_distances(spark, folder).select("vec_id", F.explode("distances").alias("d")).select(
        "vec_id", F.col("d.cluster_id").cast("int").alias("cluster_id"), F.col("d.distance").alias("distance")
    )


def assign_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's nearest label mean by cosine distance."""
    return _with_label_distances(spark, folder).select(
        "vec_id", "label", em.nearest(F.col("distances")).alias("cluster_id")
    )


def label_mean_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows, rows landing on their own label's mean, and the share."""
    assigned = assign_nearest(spark, folder).where(F.col("label").isNotNull())
    return assigned.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("cluster_id") == F.col("label"), 1).otherwise(0)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def cluster_embeddings(
    spark: SparkSession, folder: str, k: int = 10, iterations: int = 5, seed: int = 42
) -> DataFrame:
    """Seeded cosine k-means over the embeddings; each vector's final cluster."""
    vecs, n_dims = _vectors(spark, folder)
    return em.kmeans(vecs, n_dims, k, iterations, seed)
