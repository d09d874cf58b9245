"""The indexed corpus: every stage of the text chain over the landed-file change log.

``LandedCorpus`` wires the sources and operators together once, so that jobs can ask
for the stage they need (current files, lines, tokens, words, occurrences, postings)
and Spark plans only what that job uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.operators import index as ix
from wordweave.operators import text_chain as tc
from wordweave.session import materialize, read_table
from wordweave.sources import landings as ld


class LandedCorpus:
    """Text-chain stages of a corpus given as a change log, its lines and a stop list."""

    def __init__(self, landings: DataFrame, lines: DataFrame, stop_words: DataFrame | None = None):
        self.landings = landings
        self.lines = lines
        self.stop_words = stop_words

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, with_stop_words: bool = True) -> "LandedCorpus":
        """Read ``file_landings``, ``file_lines`` and ``stop_words`` from a table folder."""
        return cls(
            read_table(spark, folder, "file_landings"),
            read_table(spark, folder, "file_lines"),
            read_table(spark, folder, "stop_words") if with_stop_words else None,
        )

    def as_of(self, moment) -> "LandedCorpus":
        """The corpus as it stood at ``moment`` (notices landed at or before it)."""
        return LandedCorpus(ld.landings_as_of(self.landings, moment), self.lines, self.stop_words)

    @cached_property
    def files(self) -> DataFrame:
        return ld.current_corpus_files(self.landings)

    @cached_property
    def corpus_lines(self) -> DataFrame:
        return ld.read_corpus_lines(self.landings, self.lines)

    @cached_property
    def tokens(self) -> DataFrame:
        return tc.tokenize_lines(self.corpus_lines)

    @cached_property
    def words(self) -> DataFrame:
        return tc.words_of(self.corpus_lines, "line", "doc_id")

    @cached_property
    def stop_list(self) -> DataFrame:
        if self.stop_words is None:
            raise ValueError("this corpus was built without a stop list")
        return tc.read_stop_list(self.stop_words)

    @cached_property
    def kept_words(self) -> DataFrame:
        return tc.remove_stop_words(self.words, self.stop_list)

    @cached_property
    def word_counts(self) -> DataFrame:
        """(doc_id, word, n): kept words pre-aggregated per document.

        Both the vocabulary and the per-document counts read this relation, so it is
        written once to the shared checkpoint folder instead of running the scan and text
        chain twice.
        """
        return materialize(tc.word_counts(self.kept_words), "word-counts")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return tc.vocabulary_of(self.word_counts)

    @cached_property
    def term_counts(self) -> DataFrame:
        """(doc_id, term, n): occurrences of each term in each document."""
        return tc.term_counts(self.word_counts, self.vocabulary)

    @cached_property
    def occurrences(self) -> DataFrame:
        return tc.expand_counts(self.term_counts)

    @cached_property
    def postings(self) -> DataFrame:
        """(term, doc_id), each pair once, so replayed lines need not be removed first."""
        words = tc.words_of(ld.current_lines(self.landings, self.lines), "line", "doc_id")
        return ix.postings_from_words(tc.remove_stop_words(words, self.stop_list))

    def search(self, query: str, postings: DataFrame | None = None) -> DataFrame:
        """Documents containing every term of ``query`` after the text chain.

        Searches stored ``postings`` when given, else those of the current documents.
        """
        spark = self.lines.sparkSession
        query_doc = spark.createDataFrame([(0, query)], "doc_id long, text string")
        terms = tc.text_terms(query_doc, "text", self.stop_list).select("term").distinct()
        n_terms = terms.count()
        return ix.documents_with_all_terms(self.postings if postings is None else postings, terms, n_terms)

    def counts(self) -> DataFrame:
        """One-row size summary of every stage of the chain."""
        postings = ix.postings_from_counts(self.term_counts)
        parts = [
            ("n_documents", self.files.where(F.col("kind") == "document").agg(F.countDistinct("doc_id"))),
            ("n_lines", self.corpus_lines.agg(F.count(F.lit(1)))),
            ("n_tokens", self.tokens.agg(F.count(F.lit(1)))),
            ("n_words", self.words.agg(F.count(F.lit(1)))),
            ("n_occurrences", self.occurrences.agg(F.count(F.lit(1)))),
            ("n_postings", postings.agg(F.count(F.lit(1)))),
            ("n_terms", postings.agg(F.countDistinct("term"))),
        ]
        stacked = None
        for name, one_row in parts:
            row = one_row.toDF("n").select(F.lit(name).alias("name"), F.col("n").cast("long").alias("n"))
            stacked = row if stacked is None else stacked.unionByName(row)
        return stacked.agg(
            *[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name, _ in parts]
        )


def postings_of_states(corpus: LandedCorpus, states: list[DataFrame]) -> list[DataFrame]:
    """Postings (term, doc_id) of ``corpus`` under each of several states of its change log.

    Every landed file that is current in any state goes through the text chain once.
    """
    documents = [ld.current_documents(landings).select("landing_id", "doc_id") for landings in states]
    landed = documents[0].select("landing_id")
    for more in documents[1:]:
        landed = landed.unionByName(more.select("landing_id"))
    lines = ld.distinct_lines(corpus.lines.join(landed.distinct(), "landing_id"))
    words = tc.words_of(lines.withColumnRenamed("landing_id", "doc_id"), "line", "doc_id")
    counts = materialize(tc.word_counts(tc.remove_stop_words(words, corpus.stop_list)), "word-counts")
    terms = materialize(tc.term_counts(counts, tc.vocabulary_of(counts)), "landed-terms")
    by_landing = terms.select("term", F.col("doc_id").alias("landing_id"))
    # Two files can name one document, so their terms are merged.
    return [by_landing.join(docs, "landing_id").select("term", "doc_id").distinct() for docs in documents]
