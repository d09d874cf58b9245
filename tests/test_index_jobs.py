"""Index, search and sketch jobs over a small landed corpus, with results written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from wordweave.plans import index_jobs, landing_jobs, similarity_jobs


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up corpus: document 2 is replaced on day 3, document 3 holds stop words only.
    root = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "file_landings": (
            [
                (1, "/c/1.txt", "create", 30, t(1), t(1, 1)), (2, "/c/2.txt", "create", 9, t(1), t(1, 2)),
                (3, "/c/3.txt", "create", 7, t(1), t(1, 3)), (4, "/c/2.txt", "modify", 14, t(3), t(3, 1)),
            ],
            "landing_id long, path string, event string, size_bytes long, modified_at timestamp, landed_at timestamp",
        ),
        "file_lines": (
            [
                (1, 0, "The cats are running."), (1, 22, "Cat runs"), (2, 0, "Old water"),
                (3, 0, "the the"), (4, 0, "Running rivers"),
            ],
            "landing_id long, line_offset long, line string",
        ),
        "stop_words": ([("the",), ("are",)], "word string"),
        "documents": (
            [(1, "The cats' RUNNING!"), (1, "Rivers 2x"), (2, None), (3, "")],
            "doc_id long, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_inverted_index(spark, folder):
    found = _rows(index_jobs.inverted_index(spark, folder), "term", "doc_ids", "n_docs")
    assert found == [("cat", [1], 1), ("river", [2], 1), ("run", [1, 2], 2)]


def test_document_terms(spark, folder):
    found = _rows(index_jobs.document_terms(spark, folder), "doc_id", "terms", "n_terms", "n_occurrences")
    assert found == [(1, ["cat", "run"], 2, 4), (2, ["river", "run"], 2, 2)]


def test_stem_groups(spark, folder):
    found = _rows(index_jobs.stem_groups(spark, folder), "term", "n_words", "words")
    assert found == [("cat", 2, ["cat", "cats"]), ("river", 1, ["rivers"]), ("run", 2, ["running", "runs"])]


def test_corpus_counts(spark, folder):
    assert index_jobs.corpus_counts(spark, folder).first().asDict() == {
        "n_documents": 3, "n_lines": 4, "n_tokens": 10, "n_words": 10,
        "n_occurrences": 6, "n_postings": 4, "n_terms": 3,
    }


def test_documents_without_terms(spark, folder):
    assert _rows(index_jobs.documents_without_terms(spark, folder), "doc_id", "n_lines", "n_tokens") == [(3, 1, 2)]


def test_search_with_and_without_a_stored_index(spark, folder, tmp_path):
    landing_jobs.index_corpus_folder(spark, folder, output_dir=str(tmp_path))
    for index_dir in (None, str(tmp_path)):
        search = lambda query: _rows(index_jobs.search_all_terms(spark, folder, query, index_dir), "doc_id", "n_query_terms")
        assert search("Running, the CATS") == [(1, 2)]
        assert search("runs") == [(1, 1), (2, 1)]
        assert search("the") == search("unknown") == []


def test_index_as_of_an_earlier_day(spark, folder):
    found = _rows(landing_jobs.index_as_of(spark, folder, t(2)), "term", "doc_id")
    assert found == [("cat", 1), ("old", 2), ("run", 1), ("water", 2)]


def test_stem_documents_keeps_every_row(spark, folder):
    found = [tuple(r) for r in index_jobs.stem_documents(spark, folder).collect()]
    assert len(found) == 4 and set(found) == {(1, "river 2x"), (1, "the cat' run!"), (2, None), (3, "")}


def test_sketches_of_a_small_corpus(spark, folder):
    assert similarity_jobs.approx_vocabulary_size(spark, folder).first().n_terms_estimate == 3.0
    top = [tuple(r) for r in similarity_jobs.approx_top_terms(spark, folder, top=2).collect()]
    assert top == [("run", 2.0), ("cat", 1.0)]
    per_document = similarity_jobs.approx_distinct_terms_per_document(spark, folder)
    assert _rows(per_document, "doc_id", "n_terms_estimate") == [(1, 2.0), (2, 2.0)]
