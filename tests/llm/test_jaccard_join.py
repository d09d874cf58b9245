"""How the near-duplicate join grows with a group of near copies, and what its parts promise."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from wordweave.llm import jaccard_join
from wordweave.llm.shingles import shingle_sets


def _near_copies(n: int) -> list[tuple[int, str]]:
    """Made-up texts of 60 words, each with one word of its own."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        words = [f"w{j}" for j in range(60)]
        words[rng.randrange(60)] = f"own{i}"
        rows.append((i, " ".join(words)))
    return rows


def test_pairs_of_a_group_grow_in_proportion(spark, monkeypatch):
    stored, counts = jaccard_join.materialize, {}

    def counting(df, name):
        out = stored(df, name)
        counts[name] = counts.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(jaccard_join, "materialize", counting)
    pairs = []
    for n in (1000, 4000):
        counts.clear()
        got = jaccard_join.near_duplicate_groups(spark.createDataFrame(_near_copies(n), "doc_id long, text string").repartition(4))
        # Texts whose own words are next to each other are linked, so all of them are connected.
        assert {r.component_id for r in got.collect()} == {0}
        pairs.append(counts["candidate-pairs"])
    assert pairs[1] <= 5 * pairs[0]


def test_spanning_pairs_connect_the_nearest(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**62), 2**62, (5, 16))
    kind = rng.permutation(np.repeat(np.arange(5), 20))
    sketches = centres[kind] ^ (np.int64(1) << rng.integers(0, 62, (100, 16)))
    pairs = jaccard_join.spanning_pairs(sketches, np.full(100, 600))
    reached = {0}
    for p, q in pairs:
        assert p in reached and q not in reached
        reached.add(q)
    assert len(reached) == 100 and sum(kind[p] != kind[q] for p, q in pairs) == 4
    assert jaccard_join.spanning_pairs(sketches[:1], np.array([3])) == []


def test_profiles_of_short_texts_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10_000)), "text": [f"a few words {i}" for i in range(10_000)]})
    list(jaccard_join._profile(iter([batch.slice(0, 10)])))
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in jaccard_join._profile(iter([batch]))) == 10_000
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


def test_hashing_many_texts_takes_little_memory():
    texts = [f"word{i} " * 400 for i in range(1000)]
    tracemalloc.start()
    try:
        assert sum(len(s) for s in shingle_sets(texts)) == len(texts)
        # The texts take 3 MB.
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
