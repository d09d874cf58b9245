"""Sources: text-file folders, centroid text, stored postings and report lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from wordweave.operators import kmeans as km
from wordweave.sources import centroid_text as ct
from wordweave.sources import storage
from wordweave.sources.corpus_folder import read_corpus_folder


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_corpus_folder_lines_and_ids(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    _write(folder, "0.txt", b"a\rb\r\nc\n")
    _write(folder, "07.txt", b"z")
    _write(folder, "3.dat", b"q")
    _write(folder, "4.txt", b"")
    _write(folder, "12.md", b"m")
    _write(folder, "_x.txt", b"hidden")
    _write(folder, ".y.txt", b"hidden")
    rows = sorted(map(tuple, read_corpus_folder(spark, folder).collect()))
    assert rows == [(0, "a"), (0, "b"), (0, "c"), (3, "q"), (7, "z"), (12, "m")]


def test_corpus_folder_rejects_bad_names(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    _write(folder, "1.txt", b"one")
    _write(folder, "notes.txt", b"n")
    with pytest.raises(ValueError, match="notes.txt"):
        read_corpus_folder(spark, folder)


def test_parse_centroid_files_rejects_malformed(spark):
    # Made-up centroid files: one good, one with NaN, one with a short line,
    # one with a number beyond a double, one with a trailing carriage return.
    rows = [
        ("good.txt", 0, "0.5 1.0E-4 0.0 "), ("good.txt", 1, "-0.3 2 .5 "), ("good.txt", 2, ""),
        ("nan.txt", 0, "0.5 NaN 1"), ("nan.txt", 1, "1 1 1"),
        ("short.txt", 0, "1 2 3"), ("short.txt", 1, "1 2"),
        ("huge.txt", 0, "1 1e999"), ("return.txt", 0, "1 2\r"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = ct.parse_centroid_files(df)
    got = sorted(map(tuple, parsed.valid.collect()))
    assert got == [
        ("good.txt", 0, 0, 0.5), ("good.txt", 0, 1, 1e-4), ("good.txt", 0, 2, 0.0),
        ("good.txt", 1, 0, -0.3), ("good.txt", 1, 1, 2.0), ("good.txt", 1, 2, 0.5),
    ]
    assert sorted(r.file_name for r in parsed.rejected.collect()) == ["huge.txt", "nan.txt", "return.txt", "short.txt"]


def test_centroid_lines_round_trip(spark):
    values = spark.createDataFrame(
        [(0, 3, 0.1 + 0.2), (0, 10, 1e-17), (1, 0, 2.0 / 3.0), (1, 5, 0.0)],
        "cluster_id int, doc_id long, value double",
    )
    path = tempfile.mkdtemp(prefix="cents-", dir="/tmp") + "/out"
    ct.write_centroid_lines(values, path)
    lines = ct.read_centroid_lines(spark, path)
    back = sorted(map(tuple, ct.parse_centroid_lines(lines).collect()))
    assert back == sorted(t for t in map(tuple, values.collect()) if t[2] != 0)


def test_postings_round_trip_keeps_terms_exact(spark):
    # Made-up terms with blanks, marks and non-ASCII characters.
    rows = [(" a", 1), ("b\t", 2), ("naïve", 3), ("ﬁle", 3), ("😀", 4), ("", 5)]
    df = spark.createDataFrame(rows, "term string, doc_id long")
    path = tempfile.mkdtemp(prefix="postings-", dir="/tmp") + "/p"
    back = storage.write_postings(df, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_report_lines_order(spark):
    labels = spark.createDataFrame(
        [("b", 10), ("a", 10), ("z", 2), ("é", 2), ("Z", 2), ("m", 9)], "term string, cluster_id int"
    )
    path = tempfile.mkdtemp(prefix="report-", dir="/tmp") + "/r"
    numbered = storage.write_report_lines(km.cluster_report(labels), path)
    lines = [r.line for r in numbered.orderBy("line_no").collect()]
    assert lines == ["2\tZ", "2\tz", "2\té", "2\t3", "9\tm", "9\t1", "10\ta", "10\tb", "10\t2"]
    text = [r.value for r in spark.read.text(path + "/text").collect()]
    assert sorted(text) == sorted(lines)
    assert [r.line_no for r in numbered.orderBy("line_no").collect()] == list(range(len(lines)))
