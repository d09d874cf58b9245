"""Spelling variants against comparing all words, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wordweave.llm.spelling_variants import count_words, gram_hash, group_variants, letter_runs, lists_to_merge, near_words, variable_grams


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _words(rng: random.Random, n: int, short: int) -> list[str]:
    """Words of few different pieces, so that many grams are frequent, with slips."""
    pieces = ["ation", "tion", "al", "é", "in", "ter", "naa", "a", "ab", "ness", "ba", "𝒳"]
    words = set()
    while len(words) < n:
        word = "".join(rng.choices(pieces, k=rng.randint(1, 5)))
        words.add(word)
        i = rng.randrange(len(word))
        words.add(rng.choice([word[:i] + word[i + 1 :], word[:i] + "a" + word[i:], word[:i] + "t" + word[i + 1 :]]))
    return sorted(w for w in words if len(w) >= short)


@pytest.mark.parametrize("short", [2, 6])
def test_near_words_equal_all_comparisons(spark, short):
    words = _words(random.Random(short), 1500, 1)
    got = near_words(spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, gram int"), short)
    long_enough = [w for w in words if len(w) >= short]
    assert sorted(map(tuple, got.collect())) == [(a, b) for a in long_enough for b in long_enough if _one_edit(a, b)]


def test_no_edit_affects_both_merged_grams():
    rng = random.Random(1)
    for levels in (np.full(64, 1, np.uint8), np.full(64, 9, np.uint8), np.random.default_rng(1).integers(1, 12, 64).astype(np.uint8)):
        for word in _words(rng, 200, 6):
            merged = lists_to_merge(variable_grams(word, levels, 6))
            for i in range(len(word) + 1):
                for edited in (word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "x" + word[i + 1 :]):
                    left = {code for *_, code in variable_grams(edited, levels, 6)} if len(edited) > 1 else set()
                    assert any(code in left for *_, code in merged)
    assert gram_hash("ab") != gram_hash("ba")


def test_variants_follow_their_forms(spark):
    rows = [("colour", 500), ("color", 90), ("colr", 9), ("colxr", 9), ("colors", 18), ("zebra", 7), ("zebre", 7), ("zebru", 35), ("zebrx", 35), ("x", 3)]
    expected = {
        ("colour", None, "colour", 500, 1, None), ("color", "colour", "colour", 90, 4, 500), ("colr", "color", "colour", 9, 2, 90),
        ("colxr", "color", "colour", 9, 2, 90), ("colors", "color", "colour", 18, 1, 90), ("zebra", "zebru", "zebru", 7, 3, 35),
        ("zebre", "zebru", "zebru", 7, 3, 35), ("zebru", None, "zebru", 35, 3, None), ("zebrx", None, "zebrx", 35, 3, None), ("x", None, "x", 3, 0, None),
    }
    df = spark.createDataFrame(rows, "word string, n long")
    assert {tuple(r) for r in group_variants(df).collect()} == expected
    assert group_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_variants(df, ratio=1)


def test_words_are_runs_of_latin_letters(spark):
    texts = [(1, "Don't ÉTÉ naïve–x2y Don"), (2, None), (3, ""), (None, "don " * 1000), (4, "日本 12")]
    runs = letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {tuple(r) for r in count_words(runs).collect()} == {("don", 1002), ("t", 1), ("ÉtÉ", 1), ("naïve", 1), ("x", 1), ("y", 1)}
    assert [tuple(r) for r in count_words(runs, 2, 3).collect()] == [("don", 1002)]
