"""Driver loop of term k-means: fixed rounds, per-round checkpoints, restart, history.

Each round assigns every term to its nearest centroid and recomputes the centroids.  The
centroids of every round are written to ``<run_dir>/fit-<key>/round=NNNNN`` (Parquet, with
explicit cluster ids); the next round reads them back, which cuts the lineage so the plan does
not grow with the number of rounds.  The key stands for the postings, the start centroids and
the distance dimensions, so a run folder never mixes rounds of different fits.  A round folder
counts only once its commit marker (``_SUCCESS``) exists, so a restart continues after the last
complete round and rewrites a partly written one.

The postings are stored once as a table bucketed by (term, salt), where only hot terms
(far more postings than an average bucket) get a nonzero salt.  The assignment then runs
without a shuffle of the postings (the per-document centroid side is broadcast when its
size allows; per-term sums are combined inside each bucket before a small shuffle of one
row per term and salt), and the update joins postings and salted labels that share the
same partitioning.  A term found in most documents therefore never lands in one task.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.operators import kmeans as km
from wordweave.session import bucketed_table, collect_small, list_children, path_exists

ROUND_PREFIX = "round="
# Smallest number of postings for a term to count as hot.
MIN_HOT_DOCS = 1000


def prepare_postings(postings: DataFrame, hot_threshold: int | None = None) -> DataFrame:
    """Postings stored once as a table bucketed by (term, salt): lineage cut, layout kept.

    A term is hot when it has more postings than an average bucket (at least MIN_HOT_DOCS);
    there are at most as many such terms as buckets, so the set is collected.  A hot
    term's postings get a salt from their document id and spread over HOT_TERM_SALTS
    buckets; every other term has salt 0 and stays in one bucket.  Without hot terms the
    table is bucketed by term alone, so that sums per term need no shuffle.  Columns: term,
    doc_id, salt, hot.
    """
    spark = postings.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = bucketed_table(postings.select("term", "doc_id"), "kmeans-postings", "term", buckets)
    if hot_threshold is None:
        total = stored.count()
        hot_threshold = max(MIN_HOT_DOCS, math.ceil(total / buckets))
    hot_rows = []
    # No term has more postings than there are documents, which are quicker to count.
    if stored.select("doc_id").distinct().count() > hot_threshold:
        hot_rows = collect_small(
            stored.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_threshold),
            max(buckets, 1) if hot_threshold >= MIN_HOT_DOCS else 1_000_000,
            "the hot-term set",
        )
    if not hot_rows:
        return stored.select("term", "doc_id", F.lit(0).alias("salt"), F.lit(False).alias("hot"))
    hot = F.col("term").isin([r.term for r in hot_rows])
    salted = stored.select(
        "term",
        "doc_id",
        F.when(hot, F.pmod(F.xxhash64("doc_id"), F.lit(km.HOT_TERM_SALTS)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("salt"),
        hot.alias("hot"),
    )
    return bucketed_table(salted, "kmeans-postings", ["term", "salt"], buckets)


def round_path(run_dir: str, r: int) -> str:
    return f"{run_dir.rstrip('/')}/{ROUND_PREFIX}{r:05d}"


def complete_rounds(spark: SparkSession, run_dir: str) -> list[int]:
    """Rounds whose folders carry a commit marker, ascending."""
    rounds = []
    for name in list_children(spark, run_dir):
        if name.startswith(ROUND_PREFIX) and path_exists(spark, f"{run_dir}/{name}/_SUCCESS"):
            rounds.append(int(name[len(ROUND_PREFIX):]))
    return sorted(rounds)


def save_round(model: DataFrame, run_dir: str, r: int) -> DataFrame:
    spark = model.sparkSession
    path = round_path(run_dir, r)
    model.select("cluster_id", "doc_id", "num", "den").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_round(spark: SparkSession, run_dir: str, r: int) -> DataFrame:
    return spark.read.parquet(round_path(run_dir, r))


def _content(df: DataFrame, *columns: str) -> str:
    """Row count and hash sum: equal for equal rows in any order."""
    return str(tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()))


def fit_dir(postings: DataFrame, start: DataFrame, run_dir: str, distance_dims: int | None = None) -> str:
    """The folder below ``run_dir`` for the rounds of a fit with exactly these inputs."""
    inputs = [_content(postings, "term", "doc_id"), _content(start, "cluster_id", "doc_id", "num", "den"), distance_dims]
    key = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    return f"{run_dir.rstrip('/')}/fit-{key}"


@dataclass
class FitResult:
    model: DataFrame
    rounds_done: int
    run_dir: str  # the folder with this fit's rounds
    labels: list[DataFrame] = field(default_factory=list)
    norms: km.ClusterNorms | None = None


def fit(
    postings: DataFrame,
    start: DataFrame,
    iterations: int,
    run_dir: str,
    distance_dims: int | None = None,
    stop_after: int | None = None,
    keep_labels: bool = False,
    until_stable: bool = False,
    prepared: bool = False,
) -> FitResult:
    """Run ``iterations`` rounds from ``start``, or resume the same fit if ``run_dir`` holds it.

    Only a fit of the same postings, start and distance dimensions is resumed, and never
    beyond ``iterations`` rounds; any other starts afresh.  ``stop_after`` ends this call
    after that many rounds in total (a controlled stop; a later call with the same
    ``run_dir`` continues).  With ``until_stable`` the loop ends after the first update whose
    assignment equals the previous one.  With ``keep_labels`` every assignment pass (0 =
    against the start) is returned.  Both need every pass, so they begin at round 0.
    """
    if iterations < 0:
        raise ValueError("iterations must be at least 0")
    spark = postings.sparkSession
    pts = postings if prepared else prepare_postings(postings)
    run_dir = fit_dir(pts, start, run_dir, distance_dims)
    last = iterations if stop_after is None else min(stop_after, iterations)
    every_pass = keep_labels or until_stable

    done = [] if every_pass else [r for r in complete_rounds(spark, run_dir) if r <= last]
    r = done[-1] if done else 0
    model = load_round(spark, run_dir, r) if done else save_round(start, run_dir, 0)
    all_terms = None
    if distance_dims is not None:
        hot = F.max("hot") if "hot" in pts.columns else F.lit(False)
        all_terms = pts.groupBy("term").agg(hot.alias("hot"))

    norms = km.cluster_norms(model, distance_dims)
    passes: list[DataFrame] = []
    while r < last or every_pass:
        # Stored, because the update reads the labels twice.
        labels = km.assign_terms(pts, model, norms, distance_dims, all_terms, keep_hot=True)
        passes.append(_save_labels(labels, run_dir, r))
        stable = until_stable and len(passes) > 1 and _changed(*passes[-2:]) == 0
        if stable or r == last:
            break
        model = save_round(km.update_centroids(pts, passes[-1], model), run_dir, r + 1)
        r += 1
        norms = km.cluster_norms(model, distance_dims)
    return FitResult(model=model, rounds_done=r, run_dir=run_dir, labels=passes if every_pass else [], norms=norms)


def _save_labels(labels: DataFrame, run_dir: str, r: int) -> DataFrame:
    """Write one assignment pass (term, cluster_id, hot) and read it back."""
    path = f"{run_dir.rstrip('/')}/labels/{ROUND_PREFIX}{r:05d}"
    labels.write.mode("overwrite").parquet(path)
    return labels.sparkSession.read.parquet(path)


def _changed(before: DataFrame, after: DataFrame) -> int:
    return changed_terms(before, after).count()


def changed_terms(before: DataFrame, after: DataFrame) -> DataFrame:
    """Terms whose cluster differs between two assignment passes."""
    return (
        before.alias("b")
        .join(after.alias("a"), "term")
        .where(F.col("b.cluster_id") != F.col("a.cluster_id"))
        .select("term")
    )
