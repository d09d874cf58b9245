"""Porter suffix-stripping stemmer as a Spark column expression.

The algorithm is M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980,
with three departures: words of one or two characters are left alone, step 2 rewrites
``bli`` to ``ble`` (in place of ``abli`` to ``able``), and step 2 also rewrites ``logi``
to ``log``.

Vowels are ``a e i o u``, and ``y`` when it follows a consonant; every other character
(digits, marks, accented and non-Latin letters) is a consonant.  Conditions are tested on
the word without its suffix, and within one step the longest matching suffix decides: when
its condition fails, no shorter suffix is tried.

Each step is one ``CASE`` over a lambda variable (``transform(array(w), x -> ...)[0]``), so
the word is referenced once per step.  That keeps the expression linear in the number of
steps even when the optimizer inlines it into filters or join conditions.  Jobs
that count words run the stemmer over the distinct vocabulary, not over every occurrence.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordweave.functions.text import LETTER_RUN_PATTERN

# Prefix patterns over a stem.  Each matches a prefix of the stem when the stem has the
# property, so "stem has property P and word ends in S" is the pattern ^P.*S\z on the word.
HAS_VOWEL = "(?:[aeiou]|[^aeiou][^aeiouy]*[aeiouy])"
MEASURE_ABOVE_0 = HAS_VOWEL + "[aeiou]*[^aeiou]"
MEASURE_ABOVE_1 = MEASURE_ABOVE_0 + "[^aeiouy]*[aeiouy][aeiou]*[^aeiou]"
# Whole-stem pattern: measure exactly 1, ending consonant-vowel-consonant, the last
# consonant not w, x or y.
SHORT_STEM = "[^aeiou][^aeiouy]*[aeiouy][^aeiouwxy]"
# Stem ends in a double consonant.  A run of y letters alternates between consonant and
# vowel, so a final "yy" is a double consonant only after an even or odd run as below.
DOUBLE_CONSONANT_END = "(?:([^aeiouy])\\1|(?:[^aeiouy]|(?:^|[aeiou])y)(?:yy)+)\\z"

# Step 2 rewrites (suffix, replacement), in the order the paper lists them, with the
# two departures: bli -> ble replaces abli -> able, and logi -> log is added.
STEP2_RULES = [
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("bli", "ble"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
    ("logi", "log"),
]

# Step 3 rewrites (suffix, replacement), in the paper's order.
STEP3_RULES = [
    ("icate", "ic"),
    ("ative", ""),
    ("alize", "al"),
    ("iciti", "ic"),
    ("ical", "ic"),
    ("ful", ""),
    ("ness", ""),
]

# Step 4 suffixes that are dropped, in the paper's order; "ion" is dropped only after
# s or t and is handled separately.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _stem_matches(prefix_pattern: str, suffix: str) -> str:
    """Pattern on a word: it ends in ``suffix`` and the rest has ``prefix_pattern``."""
    return f"(?s)^{prefix_pattern}.*{suffix}\\z"


def _drop(x: Column, n: int) -> Column:
    return x.substr(F.lit(1), F.length(x) - F.lit(n))


def _bind(value: Column, step: Callable[[Column], Column]) -> Column:
    """Evaluate ``step`` on ``value`` through a lambda variable (one reference to value)."""
    return F.transform(F.array(value), step)[0]


def _suffix_step(x: Column, rules: list[tuple[str, str]], condition: str) -> Column:
    """Longest matching suffix decides; it is rewritten only if the stem meets condition."""
    cases = {}
    for suffix, replacement in rules:
        cases[suffix] = F.when(
            x.rlike(_stem_matches(condition, suffix)),
            F.concat(_drop(x, len(suffix)), F.lit(replacement)),
        ).otherwise(x)
    return _longest_suffix(x, cases)


def _longest_suffix(x: Column, cases: dict[str, Column]) -> Column:
    """The case of the longest suffix that ``x`` ends in, else ``x``.

    The last letter is tested first, so a word is compared with few of the suffixes.
    """
    by_letter = F
    for letter in sorted({suffix[-1] for suffix in cases}):
        expr = F
        for suffix in sorted((s for s in cases if s[-1] == letter), key=len, reverse=True):
            expr = expr.when(x.endswith(suffix), cases[suffix])
        by_letter = by_letter.when(x.endswith(letter), expr.otherwise(x))
    return by_letter.otherwise(x)


def _step1a(x: Column) -> Column:
    return (
        F.when(x.endswith("sses"), _drop(x, 2))
        .when(x.endswith("ies"), _drop(x, 2))
        .when(x.endswith("ss"), x)
        .when(x.endswith("s"), _drop(x, 1))
        .otherwise(x)
    )


def _step1b(x: Column) -> Column:
    """Returns struct(word, repair): repair is true after dropping ed or ing."""
    ed = x.endswith("ed") & x.rlike(_stem_matches(HAS_VOWEL, "ed"))
    ing = x.endswith("ing") & x.rlike(_stem_matches(HAS_VOWEL, "ing"))
    eed = x.endswith("eed")
    word = (
        F.when(eed, F.when(x.rlike(_stem_matches(MEASURE_ABOVE_0, "eed")), _drop(x, 1)).otherwise(x))
        .when(ed, _drop(x, 2))
        .when(ing, _drop(x, 3))
        .otherwise(x)
    )
    return F.struct(word.alias("word"), (~eed & (ed | ing)).alias("repair"))


def _step1b_repair(s: Column) -> Column:
    w = s["word"]
    repaired = (
        F.when(w.endswith("at") | w.endswith("bl") | w.endswith("iz"), F.concat(w, F.lit("e")))
        .when(
            w.rlike("(?s)" + DOUBLE_CONSONANT_END),
            F.when(w.rlike("[lsz]\\z"), w).otherwise(_drop(w, 1)),
        )
        .when(w.rlike(f"(?s)^{SHORT_STEM}\\z"), F.concat(w, F.lit("e")))
        .otherwise(w)
    )
    return F.when(s["repair"], repaired).otherwise(w)


def _step1c(x: Column) -> Column:
    return F.when(
        x.endswith("y") & x.rlike(_stem_matches(HAS_VOWEL, "y")), F.concat(_drop(x, 1), F.lit("i"))
    ).otherwise(x)


def _step2(x: Column) -> Column:
    return _suffix_step(x, STEP2_RULES, MEASURE_ABOVE_0)


def _step3(x: Column) -> Column:
    return _suffix_step(x, STEP3_RULES, MEASURE_ABOVE_0)


def _step4(x: Column) -> Column:
    cases = {}
    for suffix in STEP4_SUFFIXES:
        condition = x.rlike(_stem_matches(MEASURE_ABOVE_1, suffix))
        if suffix == "ion":
            condition = condition & (x.endswith("sion") | x.endswith("tion"))
        cases[suffix] = F.when(condition, _drop(x, len(suffix))).otherwise(x)
    return _longest_suffix(x, cases)


def _step5a(x: Column) -> Column:
    drop_e = (
        x.endswith("e")
        & x.rlike(_stem_matches(MEASURE_ABOVE_0, "e"))
        & ~x.rlike(f"(?s)^{SHORT_STEM}e\\z")
    )
    return F.when(drop_e, _drop(x, 1)).otherwise(x)


def _step5b(x: Column) -> Column:
    return F.when(
        x.endswith("ll") & x.rlike(f"(?s)^{MEASURE_ABOVE_1}"), _drop(x, 1)
    ).otherwise(x)


def porter_stem(word: Column) -> Column:
    """Stem of an already lower-cased word; words of at most two characters stay."""
    stemmed = word
    for step in (_step1a, _step1b, _step1b_repair, _step1c, _step2, _step3, _step4, _step5a, _step5b):
        stemmed = _bind(stemmed, step)
    return F.when(F.length(word) <= 2, word).otherwise(stemmed)


def stem_text(text: Column) -> Column:
    """The text with every run of letters replaced by its lower-case stem; null stays null."""
    pieces = F.regexp_extract_all(text, F.lit(LETTER_RUN_PATTERN), 0)
    stemmed = F.transform(pieces, lambda p: F.when(p.rlike("^\\p{L}"), porter_stem(F.lower(p))).otherwise(p))
    return F.array_join(stemmed, "")
