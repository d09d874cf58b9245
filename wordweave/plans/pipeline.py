"""The whole command over a plain corpus: documents and a stop list in, term clusters out.

``cluster_documents`` works on any (doc_id, text) DataFrame; ``run_text_folder`` is the
batch command form: a folder of text files named ``<doc_id>.<ext>`` and a stop-list
file (one word per line) in.  Both end in ``cluster_postings``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordweave.operators import index as ix
from wordweave.operators import kmeans as km
from wordweave.operators import text_chain as tc
from wordweave.plans import kmeans_fit as kf
from wordweave.sources import storage
from wordweave.sources.corpus_folder import read_corpus_folder, rejected_files


@dataclass
class ClusterRun:
    postings: DataFrame
    model: DataFrame  # final centroids (cluster_id, doc_id, num, den)
    labels: DataFrame  # (term, cluster_id)
    report: DataFrame  # (cluster_id, kind, value)


def read_stop_list_file(spark: SparkSession, path: str) -> DataFrame:
    """A stop-list text file as a set of exact lines (no trimming, no case folding)."""
    return spark.read.text(path).select("value").withColumnRenamed("value", "word").distinct()


def index_documents(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Postings (term, doc_id) of a (doc_id, text) corpus through the whole text chain."""
    return ix.postings_from_words(tc.remove_stop_words(tc.words_of(docs, "text", "doc_id"), tc.read_stop_list(stop_words)))


def cluster_postings(
    postings: DataFrame,
    output_dir: str,
    k: int = 6,
    iterations: int = 3,
    seed: int = 42,
    start: DataFrame | None = None,
    distance_dims: int | None = None,
) -> ClusterRun:
    """Fit ``iterations`` rounds, label every term once more and write the whole outcome.

    ``start`` replaces the seeded draw of ``k`` centroids; ``distance_dims`` restricts distances
    to documents ``0..distance_dims - 1``.  Below ``output_dir`` go ``postings/``, the rounds in
    ``centroids/``, ``final_centroids/``, ``report_rows/`` and ``report/text``.
    """
    check_arguments(k, iterations)
    out, spark = output_dir.rstrip("/"), postings.sparkSession
    postings = storage.write_postings(postings, f"{out}/postings")
    pts = kf.prepare_postings(postings)
    if start is None:
        start = km.init_centroids(pts.select("doc_id"), k, seed)
    fit = kf.fit(pts, start, iterations, f"{out}/centroids", distance_dims=distance_dims, prepared=True)
    fit.model.write.mode("overwrite").parquet(f"{out}/final_centroids")
    all_terms = pts.select("term").distinct() if distance_dims is not None else None
    labels = km.assign_terms(pts, fit.model, fit.norms, distance_dims=distance_dims, all_terms=all_terms)
    km.cluster_report(labels).write.mode("overwrite").parquet(f"{out}/report_rows")
    report = spark.read.parquet(f"{out}/report_rows")
    storage.write_report_lines(report, f"{out}/report")
    return ClusterRun(postings, fit.model, labels, report)


def check_arguments(k: int, iterations: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be an integer of at least 1")
    if not isinstance(iterations, int) or iterations < 0:
        raise ValueError("iterations must be an integer of at least 0")


def cluster_documents(docs: DataFrame, stop_words: DataFrame, run_dir: str, **settings) -> ClusterRun:
    """Index (doc_id, text) rows and cluster their terms; ``settings`` as in ``cluster_postings``."""
    check_arguments(settings.get("k", 6), settings.get("iterations", 3))
    return cluster_postings(index_documents(docs, stop_words), run_dir, **settings)


def index_text_folder(spark: SparkSession, corpus_path: str, stop_list_path: str, output_dir: str) -> DataFrame:
    """Postings of a folder of text files, stored in ``postings/`` below ``output_dir``.

    Files whose names give no document id are left out and listed in ``rejected_files/``.
    """
    out = output_dir.rstrip("/")
    rejected_files(spark, corpus_path).write.mode("overwrite").parquet(f"{out}/rejected_files")
    docs = read_corpus_folder(spark, corpus_path, skip_rejected=True)
    return storage.write_postings(index_documents(docs, read_stop_list_file(spark, stop_list_path)), f"{out}/postings")


def run_text_folder(
    spark: SparkSession, corpus_path: str, stop_list_path: str, output_dir: str, **settings
) -> DataFrame:
    """The batch command: cluster the terms of a folder of text files.

    Takes the settings of ``cluster_postings``, writes the index to ``index/`` and the outcome
    of the clustering below ``output_dir``, and returns the report rows.
    """
    check_arguments(settings.get("k", 6), settings.get("iterations", 3))
    postings = index_text_folder(spark, corpus_path, stop_list_path, f"{output_dir.rstrip('/')}/index")
    return cluster_postings(postings, output_dir, **settings).report
