"""Inverted index and the counts built on it.

Postings are the distinct (term, doc_id) pairs of the term occurrences: a binary index,
with no occurrence counts or weights.  Everything that needs "distinct per document"
aggregates in two levels, first (key, doc_id) and then key, so each level combines on the
map side and no group is collected whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wordweave.session import materialize

# Numbers of dense vectors that a task holds at a time (8 MB).
VECTOR_CELLS = 1_000_000


def postings_from_counts(term_counts: DataFrame) -> DataFrame:
    """Distinct (term, doc_id) pairs of (doc_id, term, n) counts."""
    return term_counts.select("term", "doc_id")


def postings_from_words(kept_words: DataFrame) -> DataFrame:
    """Distinct (term, doc_id) pairs of kept (doc_id, word) occurrences.

    Each document's distinct words are stored first, because both the vocabulary and the postings
    read them and the texts should be cut into words only once.
    """
    from wordweave.operators import text_chain as tc

    pairs = materialize(kept_words.select("doc_id", "word").distinct(), "document-words")
    return pairs.join(tc.vocabulary_of(pairs).hint("shuffle_hash"), "word").select("term", "doc_id").distinct()


def inverted_index(postings_df: DataFrame) -> DataFrame:
    """term, doc_ids (ascending), n_docs."""
    return postings_df.groupBy("term").agg(
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"), F.count("doc_id").alias("n_docs")
    )


def document_frequency(term_counts: DataFrame) -> DataFrame:
    """term, doc_freq (distinct documents), occurrences, from (doc_id, term, n) counts."""
    return term_counts.groupBy("term").agg(
        F.count("doc_id").alias("doc_freq"), F.sum("n").cast("long").alias("occurrences")
    )


def postings_document_frequency(postings_df: DataFrame) -> DataFrame:
    """term, doc_freq from postings."""
    return postings_df.groupBy("term").agg(F.count("doc_id").alias("doc_freq"))


def document_terms(term_counts: DataFrame) -> DataFrame:
    """Forward index from (doc_id, term, n): doc_id, terms (sorted), n_terms, n_occurrences."""
    return term_counts.groupBy("doc_id").agg(
        F.array_sort(F.collect_list("term")).alias("terms"),
        F.count("term").alias("n_terms"),
        F.sum("n").cast("long").alias("n_occurrences"),
    )


def documents_without_terms(
    document_files: DataFrame, corpus_lines: DataFrame, tokens: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Current documents with no term: doc_id, n_lines, n_tokens (0 for empty files)."""
    docs = document_files.select("doc_id").distinct()
    empty = docs.join(term_counts.select("doc_id").distinct(), "doc_id", "left_anti")
    lines = corpus_lines.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
    toks = tokens.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_tokens"))
    return (
        empty.join(lines, "doc_id", "left")
        .join(toks, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        )
    )


def documents_with_all_terms(postings_df: DataFrame, query_terms: DataFrame, n_query_terms: int) -> DataFrame:
    """Documents whose postings include every query term: doc_id, n_query_terms."""
    if n_query_terms == 0:
        return postings_df.sparkSession.createDataFrame([], "doc_id long, n_query_terms int")
    hits = postings_df.join(F.broadcast(query_terms.select("term")), "term", "left_semi")
    return (
        hits.groupBy("doc_id")
        .agg(F.count("term").alias("n"))
        .where(F.col("n") == n_query_terms)
        .select("doc_id", F.lit(n_query_terms).cast("int").alias("n_query_terms"))
    )


def word_document_index(word_occurrences: DataFrame) -> DataFrame:
    """word, doc_ids (ascending), n_docs over (doc_id, word) occurrences."""
    pairs = word_occurrences.select("word", "doc_id").distinct()
    return pairs.groupBy("word").agg(
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"), F.count("doc_id").alias("n_docs")
    )


def dense_positions(ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number distinct ids 0..N-1 in ascending order (position), without a global window."""
    from wordweave.operators.ordering import number_rows

    distinct = ids.select(id_col).distinct()
    return number_rows(distinct, [F.col(id_col)], "position").select(id_col, "position")


def dense_vectors(positions: DataFrame, n_dims: int, key: str = "term") -> DataFrame:
    """0/1 vectors of length n_dims from (key, position) pairs, built in O(n_dims) per key.

    The vectors are far larger than the pairs that they come from, so the keys are dealt over at
    least two tasks per core, and a task fills VECTOR_CELLS numbers at a time.
    """
    spark = positions.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = positions.repartition(tasks, key).groupBy(key).agg(F.collect_list("position").alias("ones"))
    rows = max(1, VECTOR_CELLS // max(1, n_dims))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ones = part.column("ones")
                row = np.repeat(np.arange(len(ones)), pc.list_value_length(ones).to_numpy())
                cells = np.zeros((len(ones), n_dims))
                cells[row, pc.list_flatten(ones).to_numpy()] = 1.0
                ends = (np.arange(len(ones) + 1) * n_dims).astype(np.int32)
                vectors = pa.ListArray.from_arrays(ends, cells.ravel())
                yield pa.RecordBatch.from_arrays([part.column(key), vectors], [key, "vector"])

    vector = StructField("vector", ArrayType(DoubleType()))
    return grouped.mapInArrow(fill, StructType([positions.schema[key], vector]))
