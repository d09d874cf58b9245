"""The whole command over a folder of text files: the twelve-document case."""

from __future__ import annotations

import os
import tempfile

import pytest

from wordweave.operators import kmeans as km
from wordweave.plans.pipeline import index_text_folder, run_text_folder

# The twelve short documents of the end-to-end case.
TEXTS = [
    "The cats are running.", "Stars (and planets) orbit.", "Baking bread, baking cakes.",
    '"Markets" traded stocks.', "Rivers flowed: [water]", "Guitars playing songs",
    "A cat runs; kittens run", "Planets and comets", "Bread needs water", "Stock prices",
    "The river floods", "Songs wanted",
]


def _folder():
    root = tempfile.mkdtemp(prefix="command-", dir="/tmp")
    corpus = os.path.join(root, "corpus")
    os.makedirs(corpus)
    for i, text in enumerate(TEXTS):
        with open(os.path.join(corpus, f"{i}.txt"), "w") as f:
            f.write(text + "\n")
    stops = os.path.join(root, "stopwords.txt")
    with open(stops, "w") as f:
        f.write("\n".join("a and are needs the want".split()) + "\n")
    return root, corpus, stops


def test_text_folder_command_writes_report(spark):
    root, corpus, stops = _folder()
    out = os.path.join(root, "out")
    report = run_text_folder(spark, corpus, stops, out, k=6, iterations=0, seed=42)
    rows = report.collect()
    assert sum(int(r.value) for r in rows if r.kind == "size") == 23
    assert len(rows) == 23 + len({r.cluster_id for r in rows})
    lines = [r.value for r in spark.read.text(os.path.join(out, "report", "text")).collect()]
    assert len(lines) == len(rows)
    assert all("\t" in line for line in lines)


def test_text_folder_command_rejects_bad_arguments(spark):
    root, corpus, stops = _folder()
    with pytest.raises(ValueError):
        run_text_folder(spark, corpus, stops, os.path.join(root, "o"), k=0)


def _report(df):
    return sorted(map(tuple, df.collect()))


def test_rerun_into_a_used_folder_follows_its_arguments(spark):
    root, corpus, stops = _folder()
    used = os.path.join(root, "used")
    run_text_folder(spark, corpus, stops, used, k=6, iterations=2, seed=42)
    changes = [{"seed": 7, "k": 3}, {"iterations": 1}, {}]
    for i, change in enumerate(changes):
        if i == len(changes) - 1:
            with open(os.path.join(corpus, "12.txt"), "w") as f:
                f.write("Planets flood the markets")
        settings = {"k": 6, "iterations": 2, "seed": 42} | change
        fresh = _report(run_text_folder(spark, corpus, stops, os.path.join(root, f"fresh{i}"), **settings))
        assert _report(run_text_folder(spark, corpus, stops, used, **settings)) == fresh


@pytest.mark.parametrize(
    "distance_dims,first",
    [(None, "bake bread cake cat flood kitten run runs; want"), (6, "bake bread cake cat comet flood kitten price run runs; want")],
)
def test_text_folder_command_takes_start_centroids(spark, distance_dims, first):
    """``comet`` and ``price`` occur only after document 5, so six dimensions cannot place them."""
    root, corpus, stops = _folder()
    values = [(0, d, 1.0) for d in (0, 2, 6)] + [(1, d, 1.0) for d in (1, 3, 4, 5, 7, 9)]
    start = km.model_from_values(spark.createDataFrame(values, "cluster_id int, doc_id long, value double"))
    out = os.path.join(root, "out")
    report = run_text_folder(spark, corpus, stops, out, iterations=0, start=start, distance_dims=distance_dims)
    members = {r.value for r in report.where("kind = 'term' and cluster_id = 0").collect()}
    assert members == set(first.split())
    assert report.where("kind = 'term'").count() == 23


def test_files_without_a_document_id_are_listed_and_left_out(spark):
    root, corpus, stops = _folder()
    names = ["notes.txt", "1047.txt.bak", " 5.txt", "１2.txt", "77", "50%25.txt", "99999999999999999999.txt", "_x.txt", ".y.txt"]
    for name in names:
        with open(os.path.join(corpus, name), "w") as f:
            f.write("" if name == "77" else "unwanted")
    with open(os.path.join(corpus, "0047.md"), "wb") as f:
        f.write("\ufeffFirst\rsecond\r\nthird".encode())
    out = os.path.join(root, "out")
    postings = index_text_folder(spark, corpus, stops, out)
    assert {r.doc_id for r in postings.collect()} == {*range(12), 47}
    assert {r.term for r in postings.where("doc_id = 47").collect()} == {"first", "second", "third"}
    rejected = spark.read.parquet(os.path.join(out, "rejected_files"))
    assert {r.file_name for r in rejected.collect()} == set(names[:-2])
