"""Term-to-term similarity over document sets.

Shared-document counts between terms are entries of the product X'X of the binary
document-term matrix X.  Two jobs use it:

* ``nearest_terms`` multiplies only the columns of a few seed terms: each document gets one
  row that says which seeds it has, and all postings are joined with it and summed per term.
* ``cooccurring_pairs`` needs every pair above a threshold m.  A term with fewer than m
  documents cannot be in such a pair, so only frequent terms take part.  Their columns are
  cut into blocks of 64 terms, and each document gets one 64-bit mask per block holding the
  block's terms it contains.  Joining each frequent posting with its document's masks and
  summing the mask bits per (term, block) gives 64 shared counts per row.  A document with
  f frequent terms therefore yields f rows per block it touches instead of f * f pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweave.operators.ordering import number_rows

BLOCK = 64


def document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def nearest_terms(postings: DataFrame, n_seeds: int = 20, top: int = 10) -> DataFrame:
    """For the n_seeds most widespread terms, the top most similar other terms by cosine.

    cosine = shared documents / sqrt(doc_freq(seed) * doc_freq(term)); ties go to the
    smaller term; terms sharing no document are never listed.
    """
    freq = document_frequencies(postings)
    seeds = freq.orderBy(F.col("doc_freq").desc(), F.col("term")).limit(n_seeds)
    # Bounded by the number of seeds.
    chosen = [(r.term, r.doc_freq) for r in seeds.collect()]
    if not chosen:
        return postings.sparkSession.createDataFrame([], "seed_term string, rank int, term string, cosine double")
    # One row per document says which seeds it has, so that no posting is repeated for each of them.
    has = [F.max((F.col("term") == term).cast("int")).alias(f"s{i}") for i, (term, _) in enumerate(chosen)]
    seed_docs = postings.where(F.col("term").isin([term for term, _ in chosen])).groupBy("doc_id").agg(*has)
    counts = postings.join(seed_docs, "doc_id").groupBy("term").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(chosen))])
    cells = F.array(
        *[
            F.struct(F.lit(term).alias("seed_term"), F.lit(n).alias("seed_freq"), F.col(f"s{i}").alias("shared"))
            for i, (term, n) in enumerate(chosen)
        ]
    )
    shared = counts.select("term", F.inline(cells)).where((F.col("shared") > 0) & (F.col("term") != F.col("seed_term")))
    scored = shared.join(freq, "term").select(
        "seed_term",
        "term",
        (F.col("shared") / F.sqrt(F.col("seed_freq") * F.col("doc_freq"))).alias("cosine"),
    )
    w = Window.partitionBy("seed_term").orderBy(F.col("cosine").desc(), F.col("term"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("seed_term", F.col("rank").cast("int"), "term", "cosine")
    )


def min_shared_documents(n_docs: int, share: float = 0.01) -> int:
    return max(2, math.ceil(share * n_docs))


def cooccurring_pairs(postings: DataFrame, min_shared: int) -> DataFrame:
    """Pairs term_a < term_b sharing at least ``min_shared`` documents, with cosine."""
    freq = document_frequencies(postings)
    frequent = number_rows(
        freq.where(F.col("doc_freq") >= min_shared), [F.col("term")], "idx"
    ).select(
        "term",
        "doc_freq",
        "idx",
        (F.col("idx") / BLOCK).cast("long").alias("block"),
        (F.col("idx") % BLOCK).cast("int").alias("bit"),
    )
    fp = postings.join(frequent, "term").select("term", "doc_id", "idx", "block", "bit")
    masks = fp.groupBy("doc_id", "block").agg(
        F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), bit)")).alias("mask")
    ).withColumnRenamed("block", "block_b")
    joined = fp.join(masks, "doc_id").where(F.col("block_b") >= F.col("block"))
    sums = joined.groupBy("term", "idx", "block_b").agg(
        *[
            F.sum(F.shiftright(F.col("mask"), j).bitwiseAND(F.lit(1))).alias(f"s{j}")
            for j in range(BLOCK)
        ]
    )
    cells = F.array(
        *[F.struct(F.lit(j).alias("j"), F.col(f"s{j}").alias("shared")) for j in range(BLOCK)]
    )
    pairs = (
        sums.select("term", "idx", "block_b", F.explode(cells).alias("c"))
        .select(
            F.col("term").alias("term_a"),
            F.col("idx").alias("idx_a"),
            (F.col("block_b") * BLOCK + F.col("c.j")).alias("idx_b"),
            F.col("c.shared").cast("long").alias("shared_docs"),
        )
        .where((F.col("shared_docs") >= min_shared) & (F.col("idx_b") > F.col("idx_a")))
    )
    fa = frequent.select(F.col("idx").alias("idx_a"), F.col("doc_freq").alias("df_a"))
    fb = frequent.select(F.col("idx").alias("idx_b"), F.col("term").alias("term_b"), F.col("doc_freq").alias("df_b"))
    return (
        pairs.join(fa, "idx_a")
        .join(fb, "idx_b")
        .select(
            "term_a",
            "term_b",
            "shared_docs",
            (F.col("shared_docs") / F.sqrt(F.col("df_a") * F.col("df_b"))).alias("cosine"),
        )
    )
