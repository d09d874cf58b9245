"""Clustering of documents by shared terms, against a version in exact fractions."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from wordweave.plans import cluster_jobs
from wordweave.plans.corpus import LandedCorpus


def _brute_force(postings, k, iterations):
    docs = {}
    for term, doc in postings:
        docs.setdefault(doc, set()).add(term)
    first = sorted(docs, key=lambda d: (-len(docs[d]), d))[:k]
    centroids = [Counter(docs[d]) for d in first]

    def assign():
        squares = [sum(n * n for n in c.values()) for c in centroids]
        labels = {}
        for doc, terms in docs.items():
            near = [Fraction(sum(c[t] for t in terms) ** 2, s) for c, s in zip(centroids, squares)]
            labels[doc] = near.index(max(near))
        return labels

    for _ in range(iterations):
        labels = assign()
        for c in set(labels.values()):
            centroids[c] = Counter(t for d, terms in docs.items() if labels[d] == c for t in terms)
    return assign()


def test_landed_documents(spark, sf0001):
    postings = [tuple(r) for r in LandedCorpus.from_folder(spark, sf0001).postings.select("term", "doc_id").collect()]
    got = cluster_jobs.group_documents_by_topic(spark, sf0001)
    assert dict(got.collect()) == _brute_force(postings, 40, 3)
