"""Change-log resolution and the incremental index store on small built logs."""

from __future__ import annotations

import datetime as dt

import pytest

from wordweave.plans.corpus import LandedCorpus
from wordweave.session import scratch_path
from wordweave.sources import landings as ld
from wordweave.sources.index_store import IndexStore

LANDING_SCHEMA = (
    "landing_id long, path string, event string, size_bytes long, modified_at timestamp, landed_at timestamp"
)


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def _log(spark):
    # Made-up change log covering late versions, ties, copies, deletes and odd names.
    rows = [
        (1, "/c/batch=1/1.txt", "create", 10, t(1), t(1, 1)),
        (1, "/c/batch=1/1.txt", "create", 10, t(1), t(1, 1)),          # repeated row
        (2, "/c/batch=1/1.txt", "modify", 12, t(3), t(3, 1)),
        (3, "/c/batch=1/1.txt", "modify", 11, t(2), t(5, 1)),          # older version landing late
        (4, "/c/batch=1/2.txt", "create", None, t(1), t(1, 2)),
        (5, "/c/batch=1/2.txt", "delete", None, t(4), t(4, 2)),
        (6, "/c/batch=1/3.txt", "create", 5, t(2), t(2, 1)),
        (7, "/c/batch=1/3.txt", "modify", 6, t(2), t(2, 2)),           # same modified_at, larger id wins
        (8, "/c/batch=1/_SUCCESS", "create", 0, t(1), t(1, 3)),
        (9, "/c/batch=1/notes.txt", "create", 3, t(1), t(1, 4)),
        (10, "/c/batch=1/１２3.txt", "create", 3, t(1), t(1, 5)),
        (11, "/c/batch=2/0001.txt", "create", 4, t(1), t(1, 6)),       # same doc id as 1.txt
        (12, "/c/batch=1/4.md", "create", 4, t(1), t(1, 7)),
        (13, "/c/batch=1/4.md", "create", 4, t(1), t(1, 8)),           # version announced twice
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _lines(spark):
    # Made-up lines for the landings above, with one replayed row and one orphan landing.
    rows = [
        (1, 0, "old words here"), (2, 0, "Rivers flowed"), (2, 14, "rivers flowed"),
        (2, 14, "rivers flowed"), (3, 0, "late older text"), (4, 0, "deleted file"),
        (6, 0, "three first"), (7, 0, "three second"), (9, 0, "invalid name"),
        (11, 0, "shared id"), (13, 0, "markdown"), (99, 0, "no notice"),
    ]
    return spark.createDataFrame(rows, "landing_id long, line_offset long, line string")


def test_current_files(spark):
    files = {r.path: r for r in ld.current_corpus_files(_log(spark)).collect()}
    assert files["/c/batch=1/1.txt"].landing_id == 2
    assert "/c/batch=1/2.txt" not in files
    assert files["/c/batch=1/3.txt"].landing_id == 7
    assert files["/c/batch=1/_SUCCESS"].kind == "hidden"
    assert files["/c/batch=1/notes.txt"].kind == "invalid"
    assert files["/c/batch=1/１２3.txt"].kind == "invalid"
    assert files["/c/batch=2/0001.txt"].doc_id == 1
    assert files["/c/batch=1/4.md"].landing_id == 13 and files["/c/batch=1/4.md"].doc_id == 4


def test_corpus_lines_and_shared_ids(spark):
    lines = sorted(map(tuple, ld.read_corpus_lines(_log(spark), _lines(spark)).collect()))
    assert lines == [
        (1, 2, 0, "Rivers flowed"), (1, 2, 14, "rivers flowed"), (1, 11, 0, "shared id"),
        (3, 7, 0, "three second"), (4, 13, 0, "markdown"),
    ]
    shared = ld.shared_doc_ids(_log(spark)).collect()
    assert [(r.doc_id, r.n_paths, r.paths) for r in shared] == [
        (1, 2, ["/c/batch=1/1.txt", "/c/batch=2/0001.txt"])
    ]


def test_dedupe_and_late_notices(spark):
    deduped = ld.dedupe_landings(_log(spark))
    assert deduped.count() == 12
    assert ld.dedupe_landings(deduped).count() == 12
    late = [(r.landing_id, r.lag_seconds) for r in ld.superseded_late_notices(_log(spark)).collect()]
    assert late == [(3, 2 * 86400)]


def test_orphans_and_rejects(spark):
    orphans = ld.orphan_line_summary(ld.orphan_lines(_log(spark), _lines(spark))).collect()
    assert [(r.landing_id, r.n_lines, r.n_bytes) for r in orphans] == [(99, 1, 10)]
    rejected = sorted((r.file_name, r.n_lines) for r in ld.reject_bad_file_names(_log(spark), _lines(spark)).collect())
    assert rejected == [("notes.txt", 1), ("１２3.txt", 0)]


def test_store_merge_equals_full_build_and_is_idempotent(spark):
    log, lines = _log(spark), _lines(spark)
    stops = spark.createDataFrame([("the",)], "word string")
    full = sorted(map(tuple, LandedCorpus(log, lines, stops).postings.collect()))
    store = IndexStore(spark, scratch_path(spark, "store-test"))
    cut = t(3)
    store.build(LandedCorpus(log.where(log.landed_at < cut), lines, stops))
    later = log.where(log.landed_at >= cut)
    store.merge(later, lines, stops)
    assert sorted(map(tuple, store.postings().select("term", "doc_id").collect())) == full
    store.merge(later, lines, stops)
    assert sorted(map(tuple, store.postings().select("term", "doc_id").collect())) == full


def test_delete_keeps_other_file_of_same_document(spark):
    log, lines = _log(spark), _lines(spark)
    stops = spark.createDataFrame([("the",)], "word string")
    store = IndexStore(spark, scratch_path(spark, "store-test"))
    store.build(LandedCorpus(log, lines, stops))
    delete = spark.createDataFrame(
        [(20, "/c/batch=1/1.txt", "delete", None, t(9), t(9, 1))], LANDING_SCHEMA
    )
    store.merge(delete, lines, stops)
    doc1 = sorted(r.term for r in store.postings().where("doc_id = 1").collect())
    assert doc1 == ["id", "share"]


def test_merge_stopped_before_its_commit_is_done_again(spark):
    """A failure while derived tables are updated leaves the old index, and a retry sees every change."""
    log, lines = _log(spark), _lines(spark)
    stops = spark.createDataFrame([("the",)], "word string")
    store = IndexStore(spark, scratch_path(spark, "store-test"))
    store.build(LandedCorpus(log, lines, stops))
    before = sorted(map(tuple, store.postings().collect()))
    delete = spark.createDataFrame([(20, "/c/batch=1/1.txt", "delete", None, t(9), t(9, 1))], LANDING_SCHEMA)
    gone = []

    def stop(result):
        raise RuntimeError("stopped")

    def note(result):
        gone.extend(sorted(r.term for r in result.previous_counts.join(result.counts, ["doc_id", "term"], "left_anti").collect()))

    with pytest.raises(RuntimeError):
        store.merge(delete, lines, stops, stop)
    assert sorted(map(tuple, store.postings().collect())) == before
    store.merge(delete, lines, stops, note)
    after = sorted(map(tuple, store.postings().collect()))
    assert gone and set(before) - set(after) == {(term, 1) for term in gone}
    store.compact()
    assert len(store.versions()) == 1
    assert sorted(map(tuple, store.postings().collect())) == after


def test_reading_a_store_does_not_shuffle_its_counts(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    store = IndexStore(spark, scratch_path(spark, "store-test"))
    store.merge(_log(spark), _lines(spark), stops)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Without size estimates, as for a store too large for them.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.counts()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
