"""Tokenising and cleaning expressions.

The text chain is: split a line into raw tokens, lower-case each token, strip a few
punctuation marks from its ends, and drop what becomes empty.  All of it is built from
JVM-side regular-expression functions so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A raw token is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed.  Vertical tab, no-break space and the like are
# token characters.
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"

# Up to two leading marks from . , ' " ( [ are removed first ...
LEADING_MARKS_PATTERN = "^[.,'\"(\\[]{1,2}"
# ... then up to two trailing marks from . , ' " : ) ]
TRAILING_MARKS_PATTERN = "[.,'\":)\\]]{1,2}\\z"

# A raw token with its cleaned word as group 1, for text that is in lower case already.  A trailing
# mark belongs to the word unless it is one of the token's last two characters and only marks follow.
_GAP, _LEADING, _TRAILING = " \\t\\n\\r\\f", ".,'\"(\\[", ".,'\":)\\]"
WORD_PATTERN = (
    f"(?=[^{_GAP}])[{_LEADING}]{{0,2}}+"
    f"((?:[^{_GAP}{_TRAILING}]++|[{_TRAILING}](?![{_TRAILING}]?(?:[{_GAP}]|\\z)))*+)"
    f"[{_TRAILING}]{{0,2}}+"
)

# Maximal runs of Unicode letters, and runs of everything else.
LETTER_RUN_PATTERN = "\\p{L}+|\\P{L}+"


def split_tokens(text: Column) -> Column:
    """Array of the raw tokens of ``text``, in order, repeats kept; empty for blank text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lowercase(token: Column) -> Column:
    """Full Unicode default lower-casing without locale rules (final sigma included)."""
    return F.lower(token)


def strip_marks(word: Column) -> Column:
    """Remove up to two leading, then up to two trailing, punctuation marks."""
    return F.regexp_replace(
        F.regexp_replace(word, LEADING_MARKS_PATTERN, ""), TRAILING_MARKS_PATTERN, ""
    )


def clean_token(token: Column) -> Column:
    """Lower-case then strip: the cleaned word of a raw token (may be empty)."""
    return strip_marks(lowercase(token))


def clean_words(text: Column) -> Column:
    """Array of the cleaned words of ``text``, one per raw token, in order (some may be empty).

    Equals ``clean_token`` of each of ``split_tokens``, but reads the text only once.
    """
    return F.regexp_extract_all(lowercase(text), F.lit(WORD_PATTERN), 1)


def has_word(token: Column) -> Column:
    """Whether a raw token's cleaned word is not empty.

    Four characters are removed at most, so only tokens up to that length have to be cleaned for it.
    """
    return (F.length(token) > 4) | (clean_token(token) != "")
