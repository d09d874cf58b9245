"""Term-clustering jobs over the landed corpus.

The standard run is k = 6 clusters, 3 rounds and seed 42 over the postings of the landed
corpus.  Each job builds the postings, fits (or reads) centroids and derives its result;
run folders go below the session's checkpoint folder unless one is given.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordweave.operators import index as ix
from wordweave.operators import kmeans as km
from wordweave.operators import topics
from wordweave.plans import kmeans_fit as kf
from wordweave.plans.corpus import LandedCorpus, postings_of_states
from wordweave.plans.pipeline import check_arguments, cluster_postings
from wordweave.session import read_table, scratch_path
from wordweave.sources import centroid_text as ct
from wordweave.sources import storage

K = 6
ITERATIONS = 3
SEED = 42
# Topics that the current documents are grouped into.
TOPICS = 40
# Files that landed from this moment on are new to the model that is refreshed.
REFRESH_CUT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@dataclass
class FittedTerms:
    corpus: LandedCorpus
    postings: DataFrame  # partitioned by term, checkpointed
    fit: kf.FitResult

    def labels(self) -> DataFrame:
        """Fresh assignment of every term against the final centroids."""
        return km.assign_terms(self.postings, self.fit.model, self.fit.norms)


def fitted_terms(
    spark: SparkSession,
    folder: str,
    k: int = K,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    distance_dims: int | None = None,
    keep_labels: bool = False,
    until_stable: bool = False,
    run_dir: str | None = None,
    start: DataFrame | None = None,
    postings: DataFrame | None = None,
) -> FittedTerms:
    """Fit the terms of the landed corpus, or of its ``postings`` where they are prepared already."""
    c = LandedCorpus.from_folder(spark, folder)
    pts = kf.prepare_postings(c.postings) if postings is None else postings
    if start is None:
        start = km.init_centroids(pts.select("doc_id"), k, seed)
    fit = kf.fit(
        pts,
        start,
        iterations,
        run_dir or scratch_path(spark, "term-kmeans"),
        distance_dims=distance_dims,
        keep_labels=keep_labels,
        until_stable=until_stable,
        prepared=True,
    )
    return FittedTerms(c, pts, fit)


def init_centroids(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Seeded start centroids over the document dimensions of the index."""
    c = LandedCorpus.from_folder(spark, folder)
    return km.model_values(km.init_centroids(c.postings.select("doc_id"), k, seed), keep_zeros=True)


def fit_term_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Final centroids of the standard fit: nonzero (cluster_id, doc_id, value)."""
    return km.model_values(fitted_terms(spark, folder).fit.model)


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every term labelled with its cluster against the final centroids."""
    return fitted_terms(spark, folder).labels()


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of terms in each non-empty cluster."""
    return km.cluster_sizes(fitted_terms(spark, folder).labels())


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster's member terms and its size, as report rows."""
    return km.cluster_report(fitted_terms(spark, folder).labels())


def term_centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine distance from every term vector to every final centroid."""
    f = fitted_terms(spark, folder)
    return km.term_distances(f.postings, f.fit.model, f.fit.norms)


def kmeans_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: size and total / mean cosine distance of members to the centroid."""
    f = fitted_terms(spark, folder)
    return km.objective_by_cluster(km.assigned_distances(f.postings, f.fit.model, f.fit.norms))


def centroid_history(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids of every round of the standard fit (round 0 is the start)."""
    f = fitted_terms(spark, folder)
    rounds = [
        km.model_values(kf.load_round(spark, f.fit.run_dir, r)).withColumn("round", F.lit(r))
        for r in range(f.fit.rounds_done + 1)
    ]
    out = rounds[0]
    for more in rounds[1:]:
        out = out.unionByName(more)
    return out.select(F.col("round").cast("int"), "cluster_id", "doc_id", "value")


def assignment_changes_per_round(spark: SparkSession, folder: str, iterations: int = 5) -> DataFrame:
    """Per round r: terms whose cluster in pass r differs from pass r - 1."""
    f = fitted_terms(spark, folder, iterations=iterations, keep_labels=True)
    passes = f.fit.labels
    n_terms = passes[0].count()
    rows = [
        (r, kf.changed_terms(passes[r - 1], passes[r]).count(), n_terms)
        for r in range(1, len(passes))
    ]
    return spark.createDataFrame(rows, "round int, changed long, n_terms long")


def kmeans_until_stable(spark: SparkSession, folder: str, max_rounds: int = 20) -> DataFrame:
    """Run until an update leaves every assignment unchanged (at most max_rounds updates)."""
    f = fitted_terms(spark, folder, iterations=max_rounds, until_stable=True)
    return f.fit.labels[-1].select(
        "term", "cluster_id", F.lit(f.fit.rounds_done).cast("int").alias("rounds")
    )


def kmeans_best_of_seeds(spark: SparkSession, folder: str, seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Fit from several seeds and keep the run with the smallest total distance."""
    c = LandedCorpus.from_folder(spark, folder)
    pts = kf.prepare_postings(c.postings)
    best = None
    for seed in seeds:
        start = km.init_centroids(pts.select("doc_id"), K, seed)
        fit = kf.fit(pts, start, ITERATIONS, scratch_path(spark, f"kmeans-seed{seed}"), prepared=True)
        assigned = km.assigned_distances(pts, fit.model, fit.norms)
        path = scratch_path(spark, f"kmeans-seed{seed}-labels")
        assigned.write.parquet(path)
        assigned = spark.read.parquet(path)
        total = assigned.agg(F.sum("distance")).first()[0] or 0.0
        if best is None or total < best[0]:
            best = (total, seed, assigned)
    return best[2].select("term", "cluster_id", F.lit(best[1]).cast("int").alias("seed"))


def kmeans_fit_first_k_dims(spark: SparkSession, folder: str) -> DataFrame:
    """The first-k-dimensions variant: distances look only at documents 0..k-1."""
    return _first_k_dims_labels(fitted_terms(spark, folder, distance_dims=K))


def _first_k_dims_labels(f: FittedTerms) -> DataFrame:
    all_terms = f.postings.select("term").distinct()
    norms = km.cluster_norms(f.fit.model, K)
    return km.assign_terms(f.postings, f.fit.model, norms, distance_dims=K, all_terms=all_terms)


def _model_from_file(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    parsed = ct.parse_centroid_files(read_table(spark, folder, "centroid_files")).valid
    chosen = parsed.where(F.col("file_name") == file_name)
    return km.model_from_values(chosen)


def kmeans_fit_from_model(spark: SparkSession, folder: str, file_name: str = "means-6x12-onehot.txt") -> DataFrame:
    """Three rounds from caller-supplied start centroids (a saved centroid file)."""
    start = _model_from_file(spark, folder, file_name)
    f = fitted_terms(spark, folder, start=start)
    return km.model_values(f.fit.model)


def kmeans_step(spark: SparkSession, folder: str, file_name: str = "means-6x12-a.txt") -> DataFrame:
    """One round against a saved model: assign every term, then recompute the centroids."""
    start = _model_from_file(spark, folder, file_name)
    f = fitted_terms(spark, folder, iterations=1, start=start)
    return km.model_values(f.fit.model)


def refresh_term_clusters(
    spark: SparkSession, folder: str, cut: dt.datetime = REFRESH_CUT, run_dir: str | None = None
) -> DataFrame:
    """Refit the clusters of the index before ``cut`` on today's index, and compare the labels.

    The new fit starts from the old one's final centroids.  One row per term of either index:
    old_cluster is null for terms that appeared, new_cluster for terms that vanished.  The centroids
    of both fits stay in ``run_dir``.
    """
    out = run_dir or scratch_path(spark, "refreshed-kmeans")
    now = LandedCorpus.from_folder(spark, folder)
    earlier = now.landings.where(F.col("landed_at") < F.lit(cut))
    old_postings, new_postings = postings_of_states(now, [earlier, now.landings])

    old = kf.prepare_postings(old_postings)
    old_fit = kf.fit(old, km.init_centroids(old.select("doc_id"), K, SEED), ITERATIONS, f"{out}/old", prepared=True)
    new = kf.prepare_postings(new_postings)
    new_fit = kf.fit(new, km.carry_over(old_fit.model, new), ITERATIONS, f"{out}/new", prepared=True)

    old_labels = km.assign_terms(old, old_fit.model, old_fit.norms).withColumnRenamed("cluster_id", "old_cluster")
    new_labels = km.assign_terms(new, new_fit.model, new_fit.norms).withColumnRenamed("cluster_id", "new_cluster")
    return old_labels.join(new_labels, "term", "full").select("term", "old_cluster", "new_cluster")


def group_documents_by_topic(spark: SparkSession, folder: str, k: int = TOPICS) -> DataFrame:
    """Cluster the current documents by the terms they share."""
    return topics.group_documents(LandedCorpus.from_folder(spark, folder).postings, k, ITERATIONS)


def cluster_top_documents(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The documents with the largest components of each final centroid."""
    values = km.model_values(fitted_terms(spark, folder).fit.model)
    w = Window.partitionBy("cluster_id").orderBy(F.col("value").desc(), F.col("doc_id"))
    return (
        values.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("cluster_id", F.col("rank").cast("int"), "doc_id", "value")
    )


def cluster_top_terms(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Each cluster's most widespread member terms."""
    f = fitted_terms(spark, folder)
    freq = ix.postings_document_frequency(f.postings)
    w = Window.partitionBy("cluster_id").orderBy(F.col("doc_freq").desc(), F.col("term"))
    return (
        f.labels()
        .join(freq, "term")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("cluster_id", F.col("rank").cast("int"), "term", "doc_freq")
    )


def document_theme_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and cluster: its distinct terms in that cluster and their share."""
    f = fitted_terms(spark, folder)
    counts = (
        f.postings.join(f.labels(), "term")
        .groupBy("doc_id", "cluster_id")
        .agg(F.count(F.lit(1)).alias("n_terms"))
    )
    total = F.sum("n_terms").over(Window.partitionBy("doc_id"))
    return counts.select("doc_id", "cluster_id", "n_terms", (F.col("n_terms") / total).alias("share"))


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate all-dimension labels against first-k-dimension labels.

    Both fits use the same postings, so the corpus is indexed once.
    """
    full = fitted_terms(spark, folder)
    first_dims = fitted_terms(spark, folder, distance_dims=K, postings=full.postings)
    a = full.labels().withColumnRenamed("cluster_id", "cluster_a")
    b = _first_k_dims_labels(first_dims).withColumnRenamed("cluster_id", "cluster_b")
    return a.join(b, "term").groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n_terms"))


def export_centroids_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fitted centroids as self-describing text lines and read them back."""
    f = fitted_terms(spark, folder)
    path = scratch_path(spark, "centroids-text")
    ct.write_centroid_lines(km.model_values(f.fit.model), path)
    return ct.read_centroid_lines(spark, path)


def write_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standard cluster report as tab-separated text lines."""
    report = km.cluster_report(fitted_terms(spark, folder).labels())
    return storage.write_report_lines(report, scratch_path(spark, "report"))


def label_terms_and_report(spark: SparkSession, folder: str, file_name: str = "means-16x12.txt") -> DataFrame:
    """Label every term against a saved centroid file and write the report text."""
    c = LandedCorpus.from_folder(spark, folder)
    pts = kf.prepare_postings(c.postings)
    model = _model_from_file(spark, folder, file_name)
    labels = km.assign_terms(pts, model)
    return storage.write_report_lines(km.cluster_report(labels), scratch_path(spark, "report"))


def cluster_terms_run(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    k: int = K,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    start: DataFrame | None = None,
    distance_dims: int | None = None,
) -> DataFrame:
    """The whole command: corpus and stop list in, term clusters with sizes out.

    Validates its arguments before any work, writes the postings table, checkpoints the
    centroids every round, keeps the final centroids, writes the report text, and fails
    on the first failed stage.
    """
    check_arguments(k, iterations)
    out = output_dir or scratch_path(spark, "cluster-terms")
    postings = LandedCorpus.from_folder(spark, folder).postings
    return cluster_postings(postings, out, k, iterations, seed, start, distance_dims).report


def cluster_terms_unseeded(spark: SparkSession, folder: str) -> DataFrame:
    """A clustering run whose start comes from a seed drawn at random (not reproducible)."""
    seed = secrets.randbelow(2**31)
    return cluster_terms_run(spark, folder, seed=seed)


def parse_centroid_files(spark: SparkSession, folder: str, rejected_dir: str | None = None) -> DataFrame:
    """Parse saved centroid text files into long-form centroids; list rejected files."""
    parsed = ct.parse_centroid_files(read_table(spark, folder, "centroid_files"))
    path = rejected_dir or scratch_path(spark, "rejected-centroid-files")
    parsed.rejected.write.mode("overwrite").parquet(path)
    return parsed.valid
