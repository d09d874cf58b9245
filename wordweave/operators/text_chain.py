"""The text chain: split, lower-case, strip, stop-word test, stem.

Each function maps DataFrames to DataFrames.  Words are stemmed once per distinct word
(the vocabulary) and occurrences are joined to that dictionary, instead of running the
stemmer over every token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.functions.stemmer import porter_stem
from wordweave.functions.text import clean_token, clean_words, has_word, lowercase, split_tokens, strip_marks
from wordweave.session import broadcast_if_small


def tokenize_lines(corpus_lines: DataFrame) -> DataFrame:
    """Raw tokens of each line: doc_id, landing_id, line_offset, position, token."""
    return corpus_lines.select(
        "doc_id",
        "landing_id",
        "line_offset",
        F.posexplode(split_tokens(F.col("line"))).alias("position", "token"),
    )


def lowercase_tokens(tokens: DataFrame) -> DataFrame:
    """Each distinct raw token and its lower-case form: token, lowered."""
    return tokens.select("token").distinct().select("token", lowercase(F.col("token")).alias("lowered"))


def strip_token_marks(tokens: DataFrame) -> DataFrame:
    """Each distinct lower-cased token and what is left after stripping marks."""
    lowered = tokens.select(lowercase(F.col("token")).alias("token")).distinct()
    return lowered.select("token", strip_marks(F.col("token")).alias("stripped"))


def clean_tokens(tokens: DataFrame) -> DataFrame:
    """Cleaned word occurrences (a bag): doc_id, word; empty words are dropped."""
    return tokens.where(has_word(F.col("token"))).select("doc_id", clean_token(F.col("token")).alias("word"))


def words_of(texts: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """Cleaned word occurrences (a bag) of a text column with the columns ``keep``: ..., word.

    The same words as ``clean_tokens`` of the texts' tokens; empty words are dropped.
    """
    return texts.select(*keep, F.explode(clean_words(F.col(text_col))).alias("word")).where("word != ''")


def read_stop_list(stop_words: DataFrame) -> DataFrame:
    """The stop list as a set of exact strings (no trimming, no case folding)."""
    return stop_words.select("word").distinct()


def remove_stop_words(words: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Drop word occurrences equal to a stop-list entry.

    The stop list is loaded once per run and broadcast after its size is checked.
    """
    return words.join(broadcast_if_small(stop_list.select("word")), "word", "left_anti").select(
        "doc_id", "word"
    )


def stem_vocabulary(kept_words: DataFrame) -> DataFrame:
    """Each distinct kept word and its stem: word, term."""
    return vocabulary_of(word_counts(kept_words))


def stem_groups(vocabulary: DataFrame) -> DataFrame:
    """For each stem: n_words and the distinct words that reduce to it, sorted."""
    return vocabulary.groupBy("term").agg(
        F.count("word").alias("n_words"), F.array_sort(F.collect_list("word")).alias("words")
    )


def word_counts(kept_words: DataFrame) -> DataFrame:
    """(doc_id, word, n): occurrences pre-aggregated per document before any shuffle join."""
    return kept_words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_of(counts: DataFrame) -> DataFrame:
    """Distinct words of a (doc_id, word, n) relation with their stems: word, term."""
    return counts.select("word").distinct().select("word", porter_stem(F.col("word")).alias("term"))


def term_counts(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(doc_id, term, n): word counts mapped to stems and summed per document and term.

    Each partition hashes its part of the vocabulary, which spares sorting the far more numerous
    counts; adaptive execution splits hot words.
    """
    return (
        counts.join(vocabulary.hint("shuffle_hash"), "word")
        .groupBy("doc_id", "term")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def expand_counts(counts: DataFrame) -> DataFrame:
    """(doc_id, term, n) back to one (doc_id, term) row per occurrence (a bag)."""
    return counts.select("doc_id", F.explode(F.array_repeat(F.col("term"), F.col("n").cast("int"))).alias("term"))


def term_occurrences(kept_words: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """One row per surviving stemmed token (a bag): doc_id, term."""
    counts = word_counts(kept_words)
    vocab = vocabulary if vocabulary is not None else vocabulary_of(counts)
    return expand_counts(term_counts(counts, vocab))


def stop_word_hits(words: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Per stop-list entry: removed occurrences and distinct documents they came from."""
    stops = stop_list.select("word")
    per_doc = (
        words.join(broadcast_if_small(stops), "word", "left_semi")
        .groupBy("word", "doc_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hits = per_doc.groupBy("word").agg(
        F.sum("n").cast("long").alias("removed"), F.count("doc_id").alias("n_docs")
    )
    return stops.join(hits, "word", "left").select(
        "word",
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
    )


def text_terms(texts: DataFrame, text_col: str, stop_list: DataFrame) -> DataFrame:
    """Run the whole chain over a (doc_id, text) relation: (doc_id, term) occurrences."""
    return term_occurrences(remove_stop_words(words_of(texts, text_col, "doc_id"), stop_list))
