"""Stages of the corpus pipeline on small made-up rows with missing and shared ids."""

from __future__ import annotations

import tempfile

import corpus_pipeline

A, B, C = (" ".join(f"{name}{i}" for i in range(40)) for name in ("apple", "birch", "cedar"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(5, A), (1, A), (5, B), (9, B), (None, C), (None, C), (None, A), (7, ""), (7, ""), (8, ""), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert _rows(kept) == sorted([(1, A), (5, B), (None, C), (7, ""), (8, ""), (None, None)], key=repr)


def test_only_leaked_rows_are_dropped_whatever_the_ids(spark):
    folder = tempfile.mkdtemp(prefix="benchmark-", dir="/tmp")
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(5, f"x {A} y"), (5, B), (None, A), (None, C)], "doc_id long, text string")
    assert _rows(corpus_pipeline.drop_leaked(spark, docs, folder)) == sorted([(5, B), (None, C)], key=repr)
