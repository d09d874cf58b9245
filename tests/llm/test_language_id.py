"""Language identification against context trees walked byte by byte."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from wordweave.llm.language_id import ORDER, fit_languages, predict_language

# Sentences invented for the tests.
LABELLED = [
    (1, "The ship left the harbour before the storm came in.", "en"),
    (2, "Where there is a will there is a way, they say.", "en"),
    (3, "Das Schiff verließ den Hafen, bevor der Sturm kam.", "de"),
    (4, "Über den Wolken muss die Freiheit grenzenlos sein", "de"),
    (5, "船は嵐の前に港を出た。", "ja"),
    (6, None, "ja"),
    (7, "no language is given here", None),
]
TEXTS = [
    (1, "the way to the harbour"),
    (2, "der Weg zum Hafen über die Brücke"),
    (3, "港の船"),
    (4, None),
    (5, ""),
    (6, "12 + 34 = 46"),
    (7, "the storm " * 60_000),
    (8, "q"),
    (8, "q"),
    (None, "die Freiheit"),
]


def folded(text: str) -> bytes:
    return b" " * ORDER + bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in text.encode().lower())


def trees(rows) -> dict:
    found = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang in rows:
        if text and lang:
            codes = folded(text)
            for i in range(ORDER, len(codes)):
                for length in range(ORDER + 1):
                    found[lang][codes[i - length : i]][codes[i]] += 1
    return found


def walked_bits(tree, text: str) -> float:
    codes, bits = folded(text), 0.0
    for i in range(ORDER, len(codes)):
        for length in range(ORDER, -1, -1):
            counts = tree.get(codes[i - length : i])
            if not counts:
                continue
            size = sum(counts.values()) + len(counts)
            if codes[i] in counts:
                bits -= math.log2(counts[codes[i]] / size)
                break
            bits -= math.log2(len(counts) / size)
        else:
            bits += 8
    return bits


def expected(text: str | None, model: dict) -> tuple[str, float]:
    if not text or not any(map(str.isalpha, text)):
        return "und", 0.0
    bits = {lang: walked_bits(model[lang], text) for lang in sorted(model)}
    best = min(bits, key=bits.get)
    return best, 1 / sum(2.0 ** max(bits[best] - b, -1000) for b in bits.values())


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))


@pytest.mark.parametrize("blocks", [1, 3])
def test_code_lengths_match_a_walk_through_the_trees(spark, model, blocks):
    docs = spark.createDataFrame([(*row, "x", 0) for row in TEXTS], "doc_id long, text string, bits string, lang int")
    got = predict_language(docs, model, block_entries=-(-model.entries // blocks)).collect()
    walked = trees(LABELLED)
    order = lambda row: (row[0] is None, row[0] or 0)
    want = sorted(((i, *expected(text, walked)) for i, text in TEXTS), key=order)
    got = sorted(map(tuple, got), key=order)
    assert [row[:2] for row in got] == [row[:2] for row in want]
    assert [row[2] for row in got] == pytest.approx([row[2] for row in want], abs=1e-4)


def test_more_languages_leave_a_tree_as_it_is(spark, model):
    english = spark.createDataFrame(LABELLED[:2], "doc_id long, text string, lang string")
    alone = {(r.key, round(r.bits, 9)) for r in fit_languages(english).table.collect()}
    assert {(r.key, round(r.bits, 9)) for r in model.table.where("lang = 'en'").collect()} == alone


def test_empty_tables(spark, model):
    texts = spark.createDataFrame(TEXTS, "doc_id long, text string")
    assert predict_language(texts.limit(0), model).collect() == []
    unlabelled = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {(r.lang_pred, r.score) for r in predict_language(texts, unlabelled).collect()} == {("und", 0.0)}
