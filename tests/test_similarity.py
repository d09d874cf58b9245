"""Similarity and sketches against brute-force Python over small built postings."""

from __future__ import annotations

import math
from collections import defaultdict

from wordweave.operators import similarity as sim
from wordweave.operators import sketches as sk


def _postings(spark):
    # Made-up postings: a few widespread terms, many rare ones, and one term-rich document.
    rows = []
    for d in range(60):
        rows.append(("alpha", d))
        if d % 2 == 0:
            rows.append(("beta", d))
        if d % 3 == 0:
            rows.append(("gamma", d))
        if d % 5 == 0:
            rows.append(("delta", d))
        rows.append((f"rare{d % 7}", d))
    rows += [(f"w{i:03d}", 59) for i in range(150)]
    return rows, spark.createDataFrame(rows, "term string, doc_id long")


def _sets(rows):
    docs = defaultdict(set)
    for t, d in rows:
        docs[t].add(d)
    return docs


def test_cooccurring_pairs_match_brute_force(spark):
    rows, df = _postings(spark)
    docs = _sets(rows)
    m = 3
    terms = sorted(docs)
    want = {}
    for i, a in enumerate(terms):
        for b in terms[i + 1:]:
            s = len(docs[a] & docs[b])
            if s >= m:
                want[(a, b)] = (s, s / math.sqrt(len(docs[a]) * len(docs[b])))
    got = {(r.term_a, r.term_b): (r.shared_docs, r.cosine) for r in sim.cooccurring_pairs(df, m).collect()}
    assert set(got) == set(want)
    for key, (s, c) in want.items():
        assert got[key][0] == s and abs(got[key][1] - c) < 1e-12


def test_nearest_terms_match_brute_force(spark):
    rows, df = _postings(spark)
    docs = _sets(rows)
    seeds = sorted(docs, key=lambda t: (-len(docs[t]), t))[:2]
    got = sim.nearest_terms(df, n_seeds=2, top=3).collect()
    for seed in seeds:
        scored = []
        for t in docs:
            if t != seed and docs[t] & docs[seed]:
                scored.append((-(len(docs[t] & docs[seed]) / math.sqrt(len(docs[t]) * len(docs[seed]))), t))
        want = [t for _, t in sorted(scored)[:3]]
        assert [r.term for r in sorted((r for r in got if r.seed_term == seed), key=lambda r: r.rank)] == want


def test_nearest_terms_join_one_row_per_document(spark):
    _, df = _postings(spark)
    plan = sim.nearest_terms(df, n_seeds=3)._jdf.queryExecution().optimizedPlan().toString()
    # The seeds of a document are gathered before its postings are joined with them.
    assert "Aggregate [doc_id" in plan


def test_nearest_terms_of_no_postings(spark):
    assert sim.nearest_terms(spark.createDataFrame([], "term string, doc_id long")).collect() == []


def test_count_min_never_under_counts(spark):
    rows, df = _postings(spark)
    docs = _sets(rows)
    est = {r.term: r.doc_freq_estimate for r in sk.count_min_document_frequency(df, width=16).collect()}
    assert set(est) == set(docs)
    assert all(est[t] >= len(docs[t]) for t in docs)


def test_vocabulary_estimate_is_close(spark):
    rows, df = _postings(spark)
    n = sk.approx_vocabulary_size(df).first()[0]
    assert abs(n - len(_sets(rows))) <= 0.05 * len(_sets(rows))
