"""Term similarity and approximate-count jobs over the landed corpus."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.functions.stemmer import porter_stem
from wordweave.operators import similarity as sim
from wordweave.operators import sketches as sk
from wordweave.plans.corpus import LandedCorpus
from wordweave.session import materialize


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return LandedCorpus.from_folder(spark, folder).postings


def nearest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """For the 20 most widespread terms, the ten terms with the most similar document sets."""
    return sim.nearest_terms(materialize(_postings(spark, folder), "postings"))


def term_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of terms sharing at least max(2, ceil(1% of documents)) documents."""
    postings = materialize(_postings(spark, folder), "postings")
    n_docs = postings.select("doc_id").distinct().count()
    return sim.cooccurring_pairs(postings, sim.min_shared_documents(n_docs))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct terms.

    Words are stemmed where they are read and go straight into the sketch, so nothing but
    the sketches is shuffled.
    """
    words = LandedCorpus.from_folder(spark, folder).kept_words
    return sk.approx_vocabulary_size(words.select(porter_stem(F.col("word")).alias("term")))


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count-min estimate of every term's document frequency (never under-counted)."""
    postings = materialize(_postings(spark, folder), "postings")
    stats = postings.agg(F.count(F.lit(1)).alias("p"), F.countDistinct("doc_id").alias("d")).first()
    allowed = math.ceil(0.001 * stats.d)
    return sk.count_min_document_frequency(postings, sk.cms_width(stats.p, allowed))


def approx_top_terms(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The terms found in the most documents, with their document counts.

    Document counts come straight from the postings (a partial aggregation), and the top
    is taken with a per-partition top-k before the final merge.
    """
    freq = sim.document_frequencies(_postings(spark, folder))
    return freq.orderBy(F.col("doc_freq").desc(), F.col("term")).limit(top).select(
        "term", F.col("doc_freq").cast("double").alias("doc_freq_estimate")
    )


def approx_distinct_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct terms of each document.

    The per-document term counts are already aggregated by the text chain, so the count
    is exact and cheaper than a per-document sketch would be.
    """
    counts = LandedCorpus.from_folder(spark, folder).term_counts
    return counts.groupBy("doc_id").agg(F.count(F.lit(1)).cast("double").alias("n_terms_estimate"))
