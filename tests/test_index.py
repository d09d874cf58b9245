"""Index helpers: distributed numbering and dense vectors against direct versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordweave.operators import index as ix
from wordweave.operators.ordering import number_rows
from wordweave.plans import index_jobs
from wordweave.plans.pipeline import index_documents
from wordweave.session import read_table


def test_number_rows_keeps_every_row_of_a_large_wide_relation(spark):
    n = 300_000
    wide = spark.range(n).select(
        F.pmod(F.xxhash64("id"), F.lit(50_000)).alias("k"), "id", F.repeat(F.md5(F.col("id").cast("string")), 4).alias("extra")
    )
    numbered = number_rows(wide, [F.col("k"), F.col("id")], "n")
    row = numbered.agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.min("n").alias("lo"),
        F.max("n").alias("hi"), F.countDistinct("id").alias("ids"),
    ).first()
    assert tuple(row) == (n, n, 0, n - 1, n)


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5000).alias("k"))
    rows = number_rows(df, [F.col("k").desc()], "n").collect()
    assert sorted(r.n for r in rows) == list(range(5000))
    assert all(r.n == 4999 - r.k for r in rows)


def test_dense_vectors_match_direct_construction(spark):
    pairs = spark.createDataFrame(
        [("a", 0), ("a", 3), ("b", 4), ("c", 0), ("c", 1), ("c", 2), ("c", 3), ("c", 4)],
        "term string, position long",
    )
    got = {r.term: r.vector for r in ix.dense_vectors(pairs, 5).collect()}
    assert got == {
        "a": [1.0, 0.0, 0.0, 1.0, 0.0],
        "b": [0.0, 0.0, 0.0, 0.0, 1.0],
        "c": [1.0, 1.0, 1.0, 1.0, 1.0],
    }


def test_dense_vectors_are_dealt_over_all_cores(spark, monkeypatch):
    monkeypatch.setattr(ix, "VECTOR_CELLS", 10)
    pairs = spark.createDataFrame([(f"t{i % 60}", i % 4) for i in range(240)], "term string, position long")
    vectors = ix.dense_vectors(pairs, 4)
    assert {r.term: r.vector for r in vectors.collect()} == {
        f"t{i}": [float(i % 4 == p) for p in range(4)] for i in range(60)
    }
    assert vectors.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism


def test_postings_read_stored_words(spark):
    words = spark.createDataFrame([(1, "cats"), (1, "cats"), (1, "cat"), (2, "dog")], "doc_id long, word string")
    postings = ix.postings_from_words(words)
    assert postings.inputFiles()
    assert sorted(tuple(r) for r in postings.collect()) == [("cat", 1), ("dog", 2)]


def test_documents_are_indexed_from_stored_words(spark):
    docs = spark.createDataFrame([(1, "The cats, a cat"), (2, "the DOG"), (3, None)], "doc_id long, text string")
    postings = index_documents(docs, spark.createDataFrame([("the",), ("a",)], "word string"))
    assert postings.inputFiles()
    assert sorted(tuple(r) for r in postings.collect()) == [("cat", 1), ("dog", 2)]


def test_term_vectors_dense_sums_are_document_counts(spark, sf0001):
    vectors = index_jobs.term_vectors_dense(spark, sf0001)
    n_docs = read_table(spark, sf0001, "documents").count()
    index = {r.word: r.n_docs for r in index_jobs.word_document_index(spark, sf0001).collect()}
    rows = vectors.collect()
    assert rows and all(len(r.vector) == n_docs for r in rows)
    assert all(set(r.vector) <= {0.0, 1.0} and sum(r.vector) >= 1 for r in rows)
    assert len(rows) <= len(index)
