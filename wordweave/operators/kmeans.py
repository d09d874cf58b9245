"""Cosine k-means over sparse binary term vectors.

A term's vector has a 1 at every document (dimension) in its postings.  A model holds k
centroids over the document dimensions in long form: ``(cluster_id, doc_id, num, den)``,
the component being ``num / den``.  Components that are zero need no row.

Keeping numerator and denominator apart makes assignments exact and independent of how
the data is partitioned.  Cosine ignores a centroid's scale, so ranking needs only the
numerators: seeded starts are integers over 2**24, decimal starts are integers over a power of
ten and updated centroids are member counts over the cluster size, so dot products are sums of
integers (exact in doubles) and the squared norms are summed as exact decimals.  Distances are
compared as exact numbers (see ``nearest``), so ties stay ties on any cluster.

Per round the plan is: join the postings with the centroids pivoted to one row per
document (k numerators), sum per term, pick the best cluster, then count members per
(cluster, document) for the new centroids.  With postings bucketed by term, the per-term
sums and the label join need no exchange; only the small per-(cluster, document) counts
are shuffled, after map-side partial aggregation.  The per-document centroid side is
broadcast only after its row count has been checked; otherwise it is shuffled by document.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweave.operators.nearest import candidate, nearest_cluster
from wordweave.session import SMALL_SIDE_ROWS, collect_small, materialize, row_count_at_most

SEED_SCALE = 16777216  # 2**24: six hex digits of an MD5 digest
MAX_CLUSTERS = 10_000
# A hot term's postings are spread over this many salts (see kmeans_fit.prepare_postings).
HOT_TERM_SALTS = 64


def seeded_unit_value(seed: Column | int, cluster_id: Column, dim: Column) -> Column:
    """Integer of the first six hex digits of md5('seed:cluster_id:dim'), in [0, 2**24)."""
    text = F.concat_ws(":", F.lit(seed).cast("string"), cluster_id.cast("string"), dim.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 6), 16, 10).cast("double")


def init_centroids(dims: DataFrame, k: int, seed: int, dim_col: str = "doc_id") -> DataFrame:
    """Seeded start model over the given dimensions: k x N components in [0, 1).

    Data values play no part; each component is a hash of (seed, cluster_id, dimension).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cells = dims.select(F.col(dim_col).alias("doc_id")).distinct().select(
        "doc_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cluster_id")
    )
    return cells.select(
        "cluster_id",
        "doc_id",
        seeded_unit_value(seed, F.col("cluster_id"), F.col("doc_id")).alias("num"),
        F.lit(float(SEED_SCALE)).alias("den"),
    )


def model_from_values(values: DataFrame) -> DataFrame:
    """Model from plain (cluster_id, doc_id, value) rows (for example a parsed file).

    Each centroid's decimals become whole numbers over one power of ten.  A centroid with a value
    of more than 15 decimal places or significant digits keeps its doubles as they are.
    """
    values = values.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("value").cast("double").alias("value"),
    )
    exact = F.col("value").try_cast("decimal(38,18)")
    places = F.length(F.regexp_extract(exact.cast("string"), r"\.([0-9]*?)0*$", 1))
    scales = values.groupBy("cluster_id").agg(
        F.max(places).alias("places"),
        F.max(F.abs("value")).alias("largest"),
        F.bool_and(F.coalesce(exact.cast("double") == F.col("value"), F.lit(False))).alias("exact"),
    )
    power = F.pow(F.lit(10.0), F.col("places"))
    whole = F.col("exact") & (F.col("places") <= 15) & (F.col("largest") * power < 1e15)
    scales = scales.select("cluster_id", F.when(whole, F.round(power)).otherwise(1.0).alias("den"))
    num = F.when(F.col("den") > 1, F.round(F.col("value") * F.col("den"))).otherwise(F.col("value"))
    return values.join(scales, "cluster_id").select("cluster_id", "doc_id", num.alias("num"), "den")


def carry_over(model: DataFrame, dims: DataFrame) -> DataFrame:
    """``model`` as the start of a fit over other documents, those of ``dims`` (doc_id).

    Documents that are gone are left out and new ones have component 0.  A cluster that loses all its
    documents stays, as a zero centroid.
    """
    kept = model.join(dims.select("doc_id").distinct(), "doc_id", "left_semi")
    clusters = model.groupBy("cluster_id").agg(F.min("doc_id").alias("doc_id"))
    emptied = clusters.join(kept.select("cluster_id").distinct(), "cluster_id", "left_anti")
    zero = emptied.select("cluster_id", "doc_id", F.lit(0.0).alias("num"), F.lit(1.0).alias("den"))
    return kept.select("cluster_id", "doc_id", "num", "den").unionByName(zero)


def model_values(model: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """(cluster_id, doc_id, value) of a model; zero components dropped unless asked."""
    out = model.select("cluster_id", "doc_id", (F.col("num") / F.col("den")).alias("value"))
    return out if keep_zeros else out.where(F.col("value") != 0)


@dataclass(frozen=True)
class ClusterNorms:
    """Per-cluster norm of the numerators, and its exact square where they are integers."""

    cluster_ids: list[int]
    norms: dict[int, float]
    squares: dict[int, Decimal | None]


def cluster_norms(model: DataFrame, distance_dims: int | None = None) -> ClusterNorms:
    """Collect the k cluster norms (k is bounded by the caller's parameter)."""
    m = model if distance_dims is None else model.where(F.col("doc_id") < distance_dims)
    whole = F.col("num").try_cast("decimal(19,0)")
    exact = F.try_sum(whole * whole)
    stats = model.select("cluster_id").distinct().join(
        m.groupBy("cluster_id").agg(
            exact.alias("sq_exact"),
            F.sum(F.col("num") * F.col("num")).alias("sq_double"),
            F.bool_and(F.col("num") == F.floor("num")).alias("integral"),
        ),
        "cluster_id",
        "left",
    )
    rows = collect_small(stats, MAX_CLUSTERS, "the centroid set")
    norms, squares = {}, {}
    for r in rows:
        square = r.sq_exact if r.integral else None
        norms[int(r.cluster_id)] = float(square if square is not None else r.sq_double or 0.0) ** 0.5
        squares[int(r.cluster_id)] = square
    return ClusterNorms(sorted(norms), norms, squares)


def _centroids_by_doc(model: DataFrame, cluster_ids: list[int], distance_dims: int | None) -> DataFrame:
    """One row per document with the k centroid numerators as columns c<id>."""
    m = model if distance_dims is None else model.where(F.col("doc_id") < distance_dims)
    return m.groupBy("doc_id").agg(
        *[F.sum(F.when(F.col("cluster_id") == c, F.col("num"))).alias(f"c{c}") for c in cluster_ids]
    )


def _maybe_broadcast(df: DataFrame, n_rows_hint: int | None) -> DataFrame:
    small = n_rows_hint <= SMALL_SIDE_ROWS if n_rows_hint is not None else row_count_at_most(df, SMALL_SIDE_ROWS)
    return F.broadcast(df) if small else df


def term_scores(
    postings: DataFrame,
    model: DataFrame,
    norms: ClusterNorms,
    distance_dims: int | None = None,
    n_dims_hint: int | None = None,
) -> DataFrame:
    """Per term: df (its dimensions), and dot<id> and cos<id> (null if a norm is 0) for every cluster.

    Terms without any posting inside ``distance_dims`` are absent.
    """
    pts = postings if distance_dims is None else postings.where(F.col("doc_id") < distance_dims)
    if not norms.cluster_ids:
        hot = F.max("hot") if "hot" in pts.columns else F.lit(False)
        return pts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), hot.alias("hot"))
    by_doc = _maybe_broadcast(_centroids_by_doc(model, norms.cluster_ids, distance_dims), n_dims_hint)
    joined = pts.join(by_doc, "doc_id", "left")
    dots = [F.coalesce(F.sum(f"c{c}"), F.lit(0.0)).alias(f"dot{c}") for c in norms.cluster_ids]
    if "salt" in pts.columns:
        # Salted postings: sum per (term, salt) inside each bucket, then per term.
        partial = joined.groupBy("term", "salt").agg(
            F.count(F.lit(1)).alias("df"), *dots, F.max("hot").alias("hot")
        )
        sums = partial.groupBy("term").agg(
            F.sum("df").alias("df"),
            *[F.sum(f"dot{c}").alias(f"dot{c}") for c in norms.cluster_ids],
            F.max("hot").alias("hot"),
        )
    else:
        sums = joined.groupBy("term").agg(F.count(F.lit(1)).alias("df"), *dots).withColumn(
            "hot", F.lit(False)
        )
    cols = [F.col("term"), F.col("df"), F.col("hot")]
    for c in norms.cluster_ids:
        norm = norms.norms[c]
        if norm == 0.0:
            cos = F.lit(None).cast("double")
        else:
            cos = F.col(f"dot{c}") / (F.sqrt(F.col("df").cast("double")) * F.lit(norm))
        cols += [F.col(f"dot{c}"), cos.alias(f"cos{c}")]
    return sums.select(*cols)


def unmatched_cluster(norms: ClusterNorms) -> int:
    """Cluster of a term that shares no document with any centroid: all tie, so the lowest id."""
    with_norm = [c for c in norms.cluster_ids if norms.norms[c] > 0]
    return min(with_norm or norms.cluster_ids, default=0)


def best_cluster(norms: ClusterNorms) -> Column:
    """Nearest cluster of a row of ``term_scores``.

    Exact ties go to the lowest id; a centroid without a norm never wins, and if none has one, the
    lowest id does.
    """
    with_norm = [c for c in norms.cluster_ids if norms.norms[c] > 0]
    if not with_norm:
        return F.lit(unmatched_cluster(norms)).cast("int")
    candidates = [candidate(F.lit(c), F.col(f"dot{c}"), F.lit(norms.norms[c]), F.lit(norms.squares[c])) for c in with_norm]
    ratios = [F.col(f"dot{c}") / F.lit(norms.norms[c]) for c in with_norm]
    return nearest_cluster(F.array(*candidates), F.array(*ratios), F.array(*[F.lit(c) for c in with_norm]))


def assign_terms(
    postings: DataFrame,
    model: DataFrame,
    norms: ClusterNorms | None = None,
    distance_dims: int | None = None,
    all_terms: DataFrame | None = None,
    n_dims_hint: int | None = None,
    keep_hot: bool = False,
) -> DataFrame:
    """Label every term with its nearest centroid: (term, cluster_id).

    With ``distance_dims``, only dimensions below it count; terms left without any of them
    have null distances everywhere and go to cluster 0 (pass ``all_terms`` or the
    postings' terms are used).  ``keep_hot`` keeps the hot-term flag of salted postings,
    which the centroid update needs.
    """
    norms = norms or cluster_norms(model, distance_dims)
    scores = term_scores(postings, model, norms, distance_dims, n_dims_hint)
    labels = scores.select("term", best_cluster(norms).alias("cluster_id"), "hot")
    if distance_dims is not None:
        if all_terms is None:
            hot = F.max("hot") if "hot" in postings.columns else F.lit(False)
            all_terms = postings.groupBy("term").agg(hot.alias("hot"))
        fallback = min(norms.cluster_ids) if norms.cluster_ids else 0
        terms = all_terms if "hot" in all_terms.columns else all_terms.withColumn("hot", F.lit(False))
        labels = terms.join(labels.drop("hot"), "term", "left").select(
            "term", F.coalesce("cluster_id", F.lit(fallback)).cast("int").alias("cluster_id"), "hot"
        )
    return labels if keep_hot else labels.drop("hot")


def term_distances(postings: DataFrame, model: DataFrame, norms: ClusterNorms | None = None) -> DataFrame:
    """(term, cluster_id, distance) for every term and cluster, over all dimensions."""
    norms = norms or cluster_norms(model)
    scores = term_scores(postings, model, norms)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("cluster_id"), (F.lit(1.0) - F.col(f"cos{c}")).alias("distance"))
            for c in norms.cluster_ids
        ]
    )
    return scores.select("term", F.explode(pairs).alias("p")).select(
        "term", F.col("p.cluster_id").cast("int").alias("cluster_id"), F.col("p.distance").alias("distance")
    )


def assigned_distances(postings: DataFrame, model: DataFrame, norms: ClusterNorms | None = None) -> DataFrame:
    """(term, cluster_id, distance) of each term to its own nearest centroid (null -> 1)."""
    norms = norms or cluster_norms(model)
    scores = term_scores(postings, model, norms).withColumn("best", best_cluster(norms))
    best = F.col("best")
    dist = F.coalesce(
        *[F.when(best == c, F.lit(1.0) - F.col(f"cos{c}")) for c in norms.cluster_ids]
        + [F.lit(None).cast("double")]
    )
    return scores.select(
        "term", best.alias("cluster_id"), F.coalesce(dist, F.lit(1.0)).alias("distance")
    )


def update_centroids(postings: DataFrame, labels: DataFrame, previous: DataFrame) -> DataFrame:
    """New centroids: arithmetic mean of each cluster's member vectors over all dimensions.

    num = members containing the document, den = members.  A cluster without members keeps
    its previous centroid.
    """
    if "salt" in postings.columns and "hot" in labels.columns:
        # Give each hot term's label to every salt, so that the join stays local to each bucket of
        # the postings.  The labels are hashed, because sorting the postings would cost far more.
        salts = F.when(
            F.col("hot"), F.sequence(F.lit(0), F.lit(HOT_TERM_SALTS - 1))
        ).otherwise(F.array(F.lit(0)))
        expanded = labels.select("term", "cluster_id", F.explode(salts).alias("salt"))
        members = postings.join(expanded.hint("shuffle_hash"), ["term", "salt"])
    else:
        members = postings.join(labels.select("term", "cluster_id"), "term")
    counts = members.groupBy("cluster_id", "doc_id").agg(
        F.count(F.lit(1)).cast("double").alias("num")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("double").alias("den"))
    fresh = counts.join(F.broadcast(sizes), "cluster_id").select("cluster_id", "doc_id", "num", "den")
    kept = previous.join(F.broadcast(sizes.select("cluster_id")), "cluster_id", "left_anti")
    return fresh.unionByName(kept.select("cluster_id", "doc_id", "num", "den"))


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """(cluster_id, n_terms) of each non-empty cluster."""
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_terms"))


def cluster_report(labels: DataFrame) -> DataFrame:
    """Each cluster's member terms (kind 'term') and its size (kind 'size').

    The labels are stored first, because both kinds of rows read them.
    """
    labels = materialize(labels, "reported-labels")
    members = labels.select("cluster_id", F.lit("term").alias("kind"), F.col("term").alias("value"))
    sizes = cluster_sizes(labels).select(
        "cluster_id", F.lit("size").alias("kind"), F.col("n_terms").cast("string").alias("value")
    )
    return members.unionByName(sizes)


def objective_by_cluster(assigned: DataFrame) -> DataFrame:
    """Per non-empty cluster: n_terms, total_distance and mean_distance (nulls count 1)."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.sum("distance").alias("total_distance"),
        (F.sum("distance") / F.count(F.lit(1))).alias("mean_distance"),
    )
