"""Exact duplicates on small made-up rows, against plain grouping."""

from __future__ import annotations

import hashlib
from collections import Counter

from wordweave.llm.exact_dedup import drop_copies, frequent_digests, mark_copies, reduce_counters

SCHEMA = "doc_id long, text string, digest string, row int, winner int"
# Null, empty, blank, repeated, nearly equal and very long texts; rows without an id.
ROWS = [
    (1, "one"), (2, "One"), (3, "one "), (4, None), (5, ""), (6, "one"), (6, "one"), (None, "one"), (None, "alone"), (None, "alone"),
    (7, "long text " * 50_000), (8, "long text " * 50_000), (9, "é"), (10, "é"), *((100 + i, "hot") for i in range(90)),
]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, "x", 0, 1) for i, t in rows], SCHEMA)


def _order(doc_id):
    return -1 if doc_id is None else doc_id


def test_copies_are_marked_like_plain_groups(spark):
    groups: dict[str, list] = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep, digest = max(ids, key=_order), hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), False, digest) for i in ids)
        expected[keep, keep, len(ids), False, digest] -= 1
        expected[keep, keep, len(ids), True, digest] += 1
    for limit in (1, 3, 1000):
        assert Counter(map(tuple, mark_copies(_docs(spark), limit=limit).collect())) == +expected
    assert mark_copies(_docs(spark, [])).count() == 0


def test_one_whole_row_of_each_group_stays(spark):
    got = drop_copies(_docs(spark))
    assert got.columns == ["doc_id", "text", "digest", "row", "winner"]
    kept = {}
    for doc_id, text in ROWS:
        kept[text or ""] = max(kept.get(text or "", -1), _order(doc_id))
    assert sorted((r.text or "", _order(r.doc_id)) for r in got.collect()) == sorted(kept.items())


def test_frequent_values_are_never_missed(spark):
    values = ["a"] * 400 + ["b"] * 260 + [f"v{i}" for i in range(340)]
    df = spark.createDataFrame([(v.encode(),) for v in values], "digest binary").repartition(7)
    for limit in (1, 2, 3, 10):
        found = frequent_digests(df, limit)
        assert len(found) <= limit
        assert {v.encode() for v, n in Counter(values).items() if n > len(values) / (limit + 1)} <= set(found)
    assert reduce_counters({b"a": 5, b"b": 3, b"c": 2}, 2) == {b"a": 3, b"b": 1}
