"""Approximate counts over the index.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``), whose register merge is
  order-free, so the estimate does not depend on partitioning.
* Document frequency: a count-min sketch over the postings, built as a DataFrame of
  (row, bucket) counters.  Each posting adds one to one bucket in each of ``depth`` rows;
  a term's estimate is the minimum of its buckets, which never under-counts.  Because it
  counts postings (distinct term-document pairs), repeated tokens and replayed lines
  cannot inflate it.  The counter table has at most depth x width rows whatever the
  corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CMS_DEPTH = 5  # failure probability per term about exp(-5)


def approx_vocabulary_size(term_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: n_terms_estimate, the HyperLogLog++ estimate of distinct terms."""
    return term_rows.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_estimate"))


def cms_width(n_postings: int, allowed_error: int) -> int:
    """Width so that the expected over-count per row is allowed_error / e."""
    return max(1, math.ceil(math.e * n_postings / max(allowed_error, 1)))


def _buckets(width: int, depth: int) -> list:
    return [
        F.struct(F.lit(r).alias("r"), F.pmod(F.xxhash64(F.lit(r), F.col("term")), F.lit(width)).alias("b"))
        for r in range(depth)
    ]


def count_min_document_frequency(postings: DataFrame, width: int, depth: int = CMS_DEPTH) -> DataFrame:
    """(term, doc_freq_estimate) for every term of the postings, never below the truth."""
    cells = postings.select("term", F.explode(F.array(*_buckets(width, depth))).alias("c"))
    counters = cells.groupBy(F.col("c.r").alias("r"), F.col("c.b").alias("b")).agg(
        F.count(F.lit(1)).alias("n")
    )
    terms = postings.select("term").distinct()
    probes = terms.select("term", F.explode(F.array(*_buckets(width, depth))).alias("c")).select(
        "term", F.col("c.r").alias("r"), F.col("c.b").alias("b")
    )
    return (
        probes.join(counters, ["r", "b"])
        .groupBy("term")
        .agg(F.min("n").cast("long").alias("doc_freq_estimate"))
    )
