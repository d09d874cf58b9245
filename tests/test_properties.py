"""Property tests: random inputs against direct implementations and invariants."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.porter_check import stem as plain_stem
from wordweave.functions.stemmer import porter_stem
from wordweave.functions.text import clean_token
from wordweave.operators import kmeans as km
from wordweave.plans import kmeans_fit as kf
from wordweave.plans.corpus import LandedCorpus
from wordweave.session import scratch_path

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

words = st.text(alphabet="aeiouybcdlmnrstgzwx", min_size=0, max_size=14)
tokens = st.text(alphabet="ab.,'\"()[]:;?!-ÉİΣ ", min_size=0, max_size=8)

LEAD = set(".,'\"([")
TRAIL = set(".,'\":)]")


def direct_clean(token: str) -> str:
    w = token.lower()
    cut = 0
    while cut < 2 and cut < len(w) and w[cut] in LEAD:
        cut += 1
    w = w[cut:]
    for _ in range(2):
        if w and w[-1] in TRAIL:
            w = w[:-1]
    return w


@SETTINGS
@given(st.lists(words, min_size=1, max_size=200))
def test_stemmer_matches_direct_implementation(spark, batch):
    df = spark.createDataFrame([(w,) for w in batch], "w string")
    got = [r[0] for r in df.select(porter_stem(F.col("w"))).collect()]
    assert got == [plain_stem(w) for w in batch]


@SETTINGS
@given(st.lists(tokens.filter(lambda t: " " not in t), min_size=1, max_size=200))
def test_cleaning_matches_direct_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(clean_token(F.col("t"))).collect()]
    assert got == [direct_clean(t) for t in batch]


LANDINGS = "landing_id long, path string, event string, size_bytes long, modified_at timestamp, landed_at timestamp"


def _corpus(spark, docs, replay):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    landings = [(i + 1, f"/c/{i}.txt", "create", 1, t0, t0) for i in range(len(docs))]
    lines = []
    for i, text in enumerate(docs):
        for j, line in enumerate(text.split("\n")):
            lines.append((i + 1, j * 1000, line))
            if replay:
                lines.append((i + 1, j * 1000, line))
    stops = spark.createDataFrame([("the",)], "word string")
    return LandedCorpus(
        spark.createDataFrame(landings * (2 if replay else 1), LANDINGS),
        spark.createDataFrame(lines, "landing_id long, line_offset long, line string"),
        stops,
    )


texts = st.lists(
    st.lists(st.sampled_from(["The", "cats", "running.", "Rivers", "flowed", "bread,", "song", "x"]), max_size=12)
    .map(" ".join),
    min_size=1,
    max_size=6,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_replayed_rows_change_nothing(spark, docs):
    once = sorted(map(tuple, _corpus(spark, docs, False).occurrences.collect()))
    twice = sorted(map(tuple, _corpus(spark, docs, True).occurrences.collect()))
    assert once == twice


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts, st.integers(min_value=1, max_value=4), st.integers(min_value=0, max_value=2))
def test_every_term_one_cluster_and_partitioning_changes_nothing(spark, docs, k, iterations):
    corpus = _corpus(spark, docs, False)
    postings = corpus.postings
    results = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            pts = kf.prepare_postings(postings, hot_threshold=1)
            start = km.init_centroids(pts.select("doc_id"), k, 7)
            fit = kf.fit(pts, start, iterations, scratch_path(spark, "prop"), prepared=True)
            labels = km.assign_terms(pts, fit.model, fit.norms)
            results.append(sorted(map(tuple, labels.collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    terms = {r.term for r in postings.collect()}
    assert [t for t, _ in results[0]] == sorted(terms)
    assert results[0] == results[1]
    report = km.cluster_report(spark.createDataFrame(results[0], "term string, cluster_id int"))
    sizes = sum(int(r.value) for r in report.where("kind = 'size'").collect())
    assert sizes == len(terms)
