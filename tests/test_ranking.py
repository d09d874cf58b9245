"""Ranked retrieval against comparing every query with every document."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from wordweave.operators.ranking import rank_documents
from wordweave.plans.index_jobs import rank_documents_for_queries


def _brute_force(documents: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for q, asked in queries.items():
        scored = [(-Fraction(len(asked & terms) ** 2, len(terms)), d) for d, terms in documents.items() if asked & terms]
        for rank, (score, d) in enumerate(sorted(scored)[:k], 1):
            rows.append((q, rank, d, round(float(-score / len(asked)) ** 0.5, 9)))
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_ranking_equals_all_comparisons(spark, k):
    rng = random.Random(k)
    # Few very frequent terms and many rare ones, short and long documents, many ties.
    terms = [f"t{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    documents = {d: set(rng.choices(terms, weights, k=rng.choice([1, 2, 5, 30, 120]))) for d in range(600)}
    queries = {q: set(rng.choices([*terms, "unknown"], [*weights, 0.1], k=rng.choice([1, 3, 10, 40]))) for q in range(40)} | {99: {"unknown"}}
    postings = spark.createDataFrame([(t, d) for d, ts in documents.items() for t in ts], "term string, doc_id long")
    asked = spark.createDataFrame([(q, t) for q, ts in queries.items() for t in ts], "query_id long, term string")
    got = rank_documents(postings, asked, k).collect()
    assert sorted((*r[:3], round(r.cosine, 9)) for r in got) == _brute_force(documents, queries, k)
    assert rank_documents(postings.limit(0), asked, k).count() == 0


def test_benchmark_texts_find_their_documents(spark, tmp_path):
    tables = {
        "documents": ([(3, "The cats are\nrunning."), (1, "Cat runs"), (2, None), (5, "old water"), (4, "run, cat; run")], "doc_id long, text string"),
        "benchmark": ([(7, "running CATS"), (8, None), (9, "the"), (10, "waters")], "item_id long, text string"),
        "stop_words": ([("the",), ("are",)], "word string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = rank_documents_for_queries(spark, str(tmp_path)).collect()
    # "cat;" keeps its mark, so document 4 shares only one of its terms "run," "cat;" "run".
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in got) == [(7, 1, 1), (7, 2, 3), (7, 3, 4), (10, 1, 5)]
