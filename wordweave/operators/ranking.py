"""Ranked retrieval: each query's most similar documents over a binary index.

Similarity is the cosine of two sets of terms: ``shared / sqrt(query terms * document terms)``.
Score bounds keep the frequent terms of a query from listing every document that has them:

* A query's rarer terms alone give a first ranking.  Its k-th score is a floor that the final
  k-th score can't fall below.
* A document whose shared terms are all among the query's ``p`` most frequent ones shares ``p``
  terms at most.  So it reaches the floor only if it is short, and a posting of a frequent term
  counts as a find only where the document is short enough.
* Only the documents found are looked up for the terms skipped so far, and ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweave.session import broadcast_if_small, materialize

# The floor is lowered by this share, so that rounding never skips a document.
_SLACK = 1e-9


def _closeness(shared: str) -> Column:
    """``shared**2 / n_terms``: orders documents as the cosine does.

    Decimals with 17 places tell different fractions apart for documents of up to 10**8 terms.
    """
    return (F.col(shared) * F.col(shared)).cast("decimal(20,0)") / F.col("n_terms").cast("decimal(16,0)")


def rank_documents(postings: DataFrame, query_terms: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, cosine)``: the ``k`` documents with the largest cosines.

    ``postings`` (term, doc_id) and ``query_terms`` (query_id, term) hold distinct pairs without
    nulls.  Cosines are compared as exact numbers, ties go to the smaller ``doc_id``.  Documents
    that share no term with a query are never listed for it.
    """
    sizes = postings.groupBy("doc_id").agg(F.count("*").alias("n_terms"))
    index = materialize(postings.join(sizes, "doc_id").select("term", "doc_id", "n_terms"), "sized-postings")
    query_terms = materialize(query_terms.select("query_id", "term"), "query-terms")
    known = index.join(broadcast_if_small(query_terms.select("term").distinct()), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_docs"))

    of_query = Window.partitionBy("query_id")
    place = F.row_number().over(of_query.orderBy(F.desc("n_docs"), "term"))
    placed = query_terms.join(known, "term").select("query_id", "term", place.alias("place"), F.count("*").over(of_query).alias("known"))
    placed = materialize(placed, "placed-terms")

    rare = placed.where(2 * F.col("place") > F.col("known"))
    first = index.join(broadcast_if_small(rare), "term").groupBy("query_id", "doc_id", "n_terms").agg(F.count("*").alias("shared"))
    order = of_query.orderBy(F.desc(_closeness("shared")))
    last = first.withColumn("floor", _closeness("shared")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    floors = last.select("query_id", (F.col("floor").cast("double") * (1 - _SLACK)).alias("floor"))
    asked = broadcast_if_small(materialize(placed.join(floors, "query_id", "left").fillna(0.0, "floor"), "bounded-terms"))

    # The fewest terms that a document of this size must share to reach the floor.
    needed = F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("floor") * F.col("n_terms"))))
    found = (
        index.join(asked, "term")
        .withColumn("needed", needed)
        .where(F.col("place") >= F.col("needed"))
        .groupBy("query_id", "doc_id", "n_terms", "needed")
        .agg(F.count("*").alias("found"))
    )
    found = materialize(found, "found-documents")
    skipped = found.alias("f").join(asked.alias("a"), (F.col("f.query_id") == F.col("a.query_id")) & (F.col("a.place") < F.col("f.needed")))
    more = skipped.select("f.query_id", "f.doc_id", "a.term").join(index.select("term", "doc_id"), ["term", "doc_id"])
    more = more.groupBy("query_id", "doc_id").agg(F.count("*").alias("more"))

    counts = query_terms.groupBy("query_id").agg(F.count("*").alias("n_query"))
    scored = found.join(more, ["query_id", "doc_id"], "left").withColumn("shared", F.col("found") + F.coalesce("more", F.lit(0)))
    best = F.row_number().over(of_query.orderBy(F.desc(_closeness("shared")), "doc_id"))
    top = scored.withColumn("rank", best).where(F.col("rank") <= k).join(counts, "query_id")
    cosine = F.col("shared") / F.sqrt(F.col("n_query").cast("double") * F.col("n_terms"))
    return top.select("query_id", "rank", "doc_id", cosine.alias("cosine"))
