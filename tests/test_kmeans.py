"""Term k-means against a brute-force NumPy version and the twelve-document case."""

from __future__ import annotations

import hashlib
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordweave.operators import kmeans as km
from wordweave.operators import text_chain as tc
from wordweave.operators.nearest import nearest_cluster
from wordweave.plans import cluster_jobs
from wordweave.plans import kmeans_fit as kf
from wordweave.plans.corpus import LandedCorpus
from wordweave.session import scratch_path


def _seeded(seed: int, c: int, d: int) -> float:
    return int(hashlib.md5(f"{seed}:{c}:{d}".encode()).hexdigest()[:6], 16) / 16777216


def _brute_force(postings, k, iterations, seed=None, start=None, distance_dims=None):
    terms = sorted({t for t, _ in postings})
    docs = sorted({d for _, d in postings})
    ti = {t: i for i, t in enumerate(terms)}
    di = {d: i for i, d in enumerate(docs)}
    x = np.zeros((len(terms), len(docs)))
    for t, d in postings:
        x[ti[t], di[d]] = 1.0
    if start is None:
        cents = np.array([[_seeded(seed, c, d) for d in docs] for c in range(k)])
    else:
        cents = start
    mask = np.array([d < distance_dims for d in docs]) if distance_dims is not None else np.ones(len(docs), bool)

    def assign(c):
        xv = x[:, mask]
        cv = c[:, mask]
        dots = xv @ cv.T
        vn = np.sqrt((xv * xv).sum(1))[:, None]
        cn = np.sqrt((cv * cv).sum(1))[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            cos = dots / (vn * cn)
        cos[~np.isfinite(cos)] = -np.inf
        return np.argmax(cos, axis=1)  # first maximum: lowest id on ties

    for _ in range(iterations):
        labels = assign(cents)
        new = cents.copy()
        for c in range(len(cents)):
            members = labels == c
            if members.any():
                new[c] = x[members].mean(0)
        cents = new
    return dict(zip(terms, assign(cents).tolist())), cents, docs


@pytest.mark.parametrize("distance_dims", [None, 6])
def test_fit_matches_brute_force(spark, sf0001, distance_dims):
    corpus = LandedCorpus.from_folder(spark, sf0001)
    postings = [(r.term, r.doc_id) for r in corpus.postings.collect()]
    want, cents, docs = _brute_force(postings, 6, 3, seed=42, distance_dims=distance_dims)
    if distance_dims is None:
        got = {r.term: r.cluster_id for r in cluster_jobs.cluster_members(spark, sf0001).collect()}
        values = {(r.cluster_id, r.doc_id): r.value for r in cluster_jobs.fit_term_centroids(spark, sf0001).collect()}
        expect_values = {
            (c, d): cents[c, j] for c in range(6) for j, d in enumerate(docs) if cents[c, j] != 0
        }
        assert set(values) == set(expect_values)
        assert all(abs(values[key] - expect_values[key]) < 1e-12 for key in values)
    else:
        got = {r.term: r.cluster_id for r in cluster_jobs.kmeans_fit_first_k_dims(spark, sf0001).collect()}
    assert got == want


def _twelve_documents(spark):
    # The twelve short documents and six-word stop list of the end-to-end case.
    texts = [
        "The cats are running.", "Stars (and planets) orbit.", "Baking bread, baking cakes.",
        '"Markets" traded stocks.', "Rivers flowed: [water]", "Guitars playing songs",
        "A cat runs; kittens run", "Planets and comets", "Bread needs water", "Stock prices",
        "The river floods", "Songs wanted",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stops = spark.createDataFrame([(w,) for w in "a and are needs the want".split()], "word string")
    return tc.text_terms(docs, "text", tc.read_stop_list(stops)).select("term", "doc_id").distinct()


ALL_DIMS = {
    0: "cat kitten run runs;", 1: "comet orbit planet star", 2: "bake bread cake water",
    3: "market price stock trade", 4: "flood flow river", 5: "guitar plai song want",
}
FIRST_SIX = {
    0: "cat comet flood kitten price run runs; want", 1: "orbit planet star", 2: "bake bread cake",
    3: "market stock trade", 4: "flow river water", 5: "guitar plai song",
}


@pytest.mark.parametrize("iterations", [0, 1, 2, 3])
@pytest.mark.parametrize("distance_dims,expected", [(None, ALL_DIMS), (6, FIRST_SIX)])
def test_twelve_documents_end_to_end(spark, iterations, distance_dims, expected):
    postings = kf.prepare_postings(_twelve_documents(spark))
    onehot = [(c, d, 1.0 if d in (c, c + 6) else 0.0) for c in range(6) for d in range(12)]
    start = km.model_from_values(spark.createDataFrame(onehot, "cluster_id int, doc_id long, value double"))
    fit = kf.fit(postings, start, iterations, scratch_path(spark, "twelve"), distance_dims=distance_dims, prepared=True)
    norms = km.cluster_norms(fit.model, distance_dims)
    labels = km.assign_terms(postings, fit.model, norms, distance_dims=distance_dims)
    got = {}
    for r in labels.collect():
        got.setdefault(r.cluster_id, []).append(r.term)
    assert {c: " ".join(sorted(ts)) for c, ts in got.items()} == expected
    report = km.cluster_report(labels)
    assert report.count() == 29


def test_centroid_after_one_update(spark):
    postings = kf.prepare_postings(_twelve_documents(spark))
    onehot = [(c, d, 1.0 if d in (c, c + 6) else 0.0) for c in range(6) for d in range(12)]
    start = km.model_from_values(spark.createDataFrame(onehot, "cluster_id int, doc_id long, value double"))
    fit = kf.fit(postings, start, 1, scratch_path(spark, "twelve"), prepared=True)
    c2 = {r.doc_id: r.value for r in km.model_values(fit.model).where("cluster_id = 2").collect()}
    assert c2 == {2: 0.75, 4: 0.25, 8: 0.5}


def test_resume_continues_after_last_complete_round(spark, sf0001):
    corpus = LandedCorpus.from_folder(spark, sf0001)
    pts = kf.prepare_postings(corpus.postings)
    start = km.init_centroids(pts.select("doc_id"), 6, 42)
    straight = kf.fit(pts, start, 4, scratch_path(spark, "straight"), prepared=True)
    run_dir = scratch_path(spark, "stopped")
    first = kf.fit(pts, start, 4, run_dir, stop_after=2, prepared=True)
    assert first.rounds_done == 2
    assert kf.complete_rounds(spark, first.run_dir) == [0, 1, 2]
    second = kf.fit(pts, start, 4, run_dir, prepared=True)
    assert second.rounds_done == 4
    a = sorted(map(tuple, km.model_values(straight.model).collect()))
    b = sorted(map(tuple, km.model_values(second.model).collect()))
    assert a == b


def test_bad_arguments_fail_before_work(spark, sf0001):
    with pytest.raises(ValueError):
        cluster_jobs.cluster_terms_run(spark, sf0001, k=0)
    with pytest.raises(ValueError):
        cluster_jobs.cluster_terms_run(spark, sf0001, iterations=-1)


@pytest.mark.parametrize("distance_dims", [None, 6])
def test_salted_hot_terms_give_the_same_fit(spark, sf0001, distance_dims):
    corpus = LandedCorpus.from_folder(spark, sf0001)
    postings = [(r.term, r.doc_id) for r in corpus.postings.collect()]
    want, _, _ = _brute_force(postings, 6, 2, seed=42, distance_dims=distance_dims)
    pts = kf.prepare_postings(corpus.postings, hot_threshold=1)
    assert pts.where("hot").count() > 0 and pts.where("salt > 0").count() > 0
    start = km.init_centroids(pts.select("doc_id"), 6, 42)
    fit = kf.fit(pts, start, 2, scratch_path(spark, "salted"), distance_dims=distance_dims, prepared=True)
    norms = km.cluster_norms(fit.model, distance_dims)
    labels = km.assign_terms(pts, fit.model, norms, distance_dims=distance_dims)
    assert {r.term: r.cluster_id for r in labels.collect()} == want


def test_update_joins_bucketed_postings_without_exchange(spark, sf0001):
    corpus = LandedCorpus.from_folder(spark, sf0001)
    pts = kf.prepare_postings(corpus.postings, hot_threshold=1)
    model = km.init_centroids(pts.select("doc_id"), 6, 42)
    labels = km.assign_terms(pts, model, keep_hot=True)
    plan = km.update_centroids(pts, labels, model)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    joined_scans = [
        i for i, line in enumerate(lines)
        if "kmeans_postings" in line and "salt" in line and "term" in line
    ]
    assert joined_scans
    for i in joined_scans:
        assert "Bucketed: true" in lines[i]
        assert "Exchange" not in lines[i - 1]


@pytest.mark.parametrize(
    "docs,centroids",
    [([0], [(1, 1), (3, 3)]), ([0], [(3e10, 3e10), (1e10, 1e10)]), ([0, 1, 2], [(0.3, 0.2, 0.1), (0.1, 0.2, 0.3)])],
)
def test_exact_ties_go_to_the_lowest_cluster(spark, docs, centroids):
    postings = spark.createDataFrame([("word", d) for d in docs], "term string, doc_id long")
    cells = [(c, d, float(v)) for c, values in enumerate(centroids) for d, v in enumerate(values)]
    model = km.model_from_values(spark.createDataFrame(cells, "cluster_id int, doc_id long, value double"))
    assert [tuple(r) for r in km.assign_terms(postings, model).collect()] == [("word", 0)]


def test_nearest_centroid_matches_exact_fractions(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        dot, square = int(rng.integers(1, 2**40)), int(rng.integers(2**50, 2**62))
        scale = int(rng.integers(1, 2**12))
        # A scaled copy ties exactly; one unit more or less is too close for doubles.
        squares = [(dot, square), (dot * scale, square * scale**2 + int(rng.integers(-1, 2)))]
        rows.append((i, [(c, float(d), s**0.5, Decimal(s)) for c, (d, s) in enumerate(squares)]))
    rows.append((300, [(3, 0.0, 1.0, Decimal(1)), (4, 0.0, 2.0, Decimal(4))]))
    rows.append((301, [(3, 0.5, 1.0, None), (4, 0.7, 1.0, None)]))
    rows.append((302, []))
    schema = "i int, c array<struct<id:int,dot:double,norm:double,square:decimal(28,0)>>"
    got = dict(spark.createDataFrame(rows, schema).select("i", nearest_cluster(F.col("c"))).collect())
    want = {
        i: max(c, key=lambda x: (Fraction(int(x[1]) ** 2, int(x[3])), -x[0]))[0] for i, c in rows[:300]
    }
    assert len(set(want.values())) == 2
    assert got == want | {300: 3, 301: 4, 302: None}


def test_carry_over_keeps_a_cluster_without_documents(spark):
    cells = [(0, 1, 1.0, 1.0), (0, 2, 2.0, 3.0), (1, 1, 1.0, 2.0)]
    model = spark.createDataFrame(cells, "cluster_id int, doc_id long, num double, den double")
    dims = spark.createDataFrame([(2,), (2,), (5,)], "doc_id long")
    assert sorted(map(tuple, km.carry_over(model, dims).collect())) == [(0, 2, 2.0, 3.0), (1, 1, 0.0, 1.0)]


def test_refreshed_clusters_match_brute_force(spark, sf0001):
    now = LandedCorpus.from_folder(spark, sf0001)
    earlier = now.landings.where(F.col("landed_at") < F.lit(cluster_jobs.REFRESH_CUT))
    before = LandedCorpus(earlier, now.lines, now.stop_words)
    old = [(r.term, r.doc_id) for r in before.postings.collect()]
    new = [(r.term, r.doc_id) for r in now.postings.collect()]
    old_labels, cents, docs = _brute_force(old, 6, 3, seed=42)
    column = {d: cents[:, j] for j, d in enumerate(docs)}
    start = np.array([column.get(d, np.zeros(6)) for d in sorted({d for _, d in new})]).T
    new_labels, _, _ = _brute_force(new, 6, 3, start=start)
    want = {t: (old_labels.get(t), new_labels.get(t)) for t in old_labels.keys() | new_labels.keys()}
    rows = cluster_jobs.refresh_term_clusters(spark, sf0001).collect()
    assert len(rows) == len(want)
    assert {r.term: (r.old_cluster, r.new_cluster) for r in rows} == want


def test_centroids_that_all_miss_a_vector_tie_without_a_division(spark):
    # Squares of zero would fail if the ratios were divided out.
    schema = "c array<struct<id int, dot double, norm double, square decimal(28,0)>>"
    rows = [([(3, 0.0, 1.0, Decimal(0)), (5, 0.0, 2.0, Decimal(0))],), ([],)]
    got = spark.createDataFrame(rows, schema).select(nearest_cluster(F.col("c"))).collect()
    assert [r[0] for r in got] == [3, None]


def test_report_reads_stored_labels(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 2)], "term string, cluster_id int")
    report = km.cluster_report(labels)
    assert report.inputFiles()
    assert sorted(tuple(r) for r in report.collect()) == [
        (0, "size", "2"), (0, "term", "a"), (0, "term", "b"), (2, "size", "1"), (2, "term", "c"),
    ]


def test_both_models_of_the_agreement_share_one_index(spark, sf0001, monkeypatch):
    prepared = []
    prepare = kf.prepare_postings
    monkeypatch.setattr(kf, "prepare_postings", lambda postings: prepared.append(prepare(postings)) or prepared[-1])
    got = cluster_jobs.model_agreement(spark, sf0001)
    assert got.agg(F.sum("n_terms")).first()[0] == prepared[0].select("term").distinct().count()
    assert len(prepared) == 1


def test_terms_are_labelled_without_a_shuffle_of_their_sums(spark):
    rows = [(f"t{i % 9}", i) for i in range(90)]
    pts = kf.prepare_postings(spark.createDataFrame(rows, "term string, doc_id long"))
    model = km.init_centroids(pts.select("doc_id"), 3, 1)
    model = spark.createDataFrame(model.collect(), model.schema)
    plan = km.assign_terms(pts, model)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(term" not in plan


def test_both_states_of_refreshed_clusters_share_one_text_chain(spark, sf0001, monkeypatch):
    stemmed = []
    vocabulary_of = tc.vocabulary_of
    monkeypatch.setattr(tc, "vocabulary_of", lambda counts: stemmed.append(1) or vocabulary_of(counts))
    cluster_jobs.refresh_term_clusters(spark, sf0001)
    assert len(stemmed) == 1


def test_postings_go_straight_into_the_bucketed_table(spark, monkeypatch):
    read = []
    store = kf.bucketed_table
    monkeypatch.setattr(kf, "bucketed_table", lambda df, *args: read.extend(df.inputFiles()) or store(df, *args))
    pts = kf.prepare_postings(spark.createDataFrame([("a", 1), ("a", 2), ("b", 2)], "term string, doc_id long"))
    assert sorted(tuple(r) for r in pts.collect()) == [("a", 1, 0, False), ("a", 2, 0, False), ("b", 2, 0, False)]
    assert read == []
