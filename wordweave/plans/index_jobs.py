"""Text-chain and index jobs over a table folder.

Each job takes the Spark session and the folder holding the input tables and returns a
DataFrame.  Inputs: ``file_landings``, ``file_lines`` and ``stop_words`` (the landed
corpus), or ``documents`` (doc_id, text) for the jobs over a documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.functions.stemmer import stem_text
from wordweave.operators import index as ix
from wordweave.operators import ranking
from wordweave.operators import text_chain as tc
from wordweave.plans.corpus import LandedCorpus
from wordweave.session import read_table, spread

# Query used by the search job when none is given.
DEFAULT_SEARCH_QUERY = "The Beafengs, Thilglairnzal."


def corpus(spark: SparkSession, folder: str) -> LandedCorpus:
    return LandedCorpus.from_folder(spark, folder)


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens of every current document line, with their position in the line."""
    return corpus(spark, folder).tokens


def lowercase_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw token and its lower-case form."""
    return tc.lowercase_tokens(corpus(spark, folder).tokens)


def strip_token_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct lower-cased token and the word left after stripping end marks."""
    return tc.strip_token_marks(corpus(spark, folder).tokens)


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned word occurrence of the current documents (before the stop list)."""
    return corpus(spark, folder).words


def read_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """The stop list as a set of exact strings."""
    return tc.read_stop_list(read_table(spark, folder, "stop_words"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word occurrences that are not in the stop list."""
    return corpus(spark, folder).kept_words


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct kept word and its Porter stem."""
    return corpus(spark, folder).vocabulary


def stem_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each stem with the distinct words that reduce to it."""
    return tc.stem_groups(corpus(spark, folder).vocabulary)


def term_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One (doc_id, term) row per surviving stemmed token: the whole text chain."""
    return corpus(spark, folder).occurrences


def stop_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many cleaned word occurrences (and documents) each stop-list entry removes."""
    c = corpus(spark, folder)
    return tc.stop_word_hits(c.words, c.stop_list)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each term, the sorted set of current documents containing it."""
    return ix.inverted_index(corpus(spark, folder).postings)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term: distinct documents and occurrence rows."""
    return ix.document_frequency(corpus(spark, folder).term_counts)


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Forward index: each document's distinct sorted terms and counts."""
    return ix.document_terms(corpus(spark, folder).term_counts)


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-row size summary of the corpus at each stage of the text chain."""
    return corpus(spark, folder).counts()


def documents_without_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents contributing no term, with their line and token counts."""
    c = corpus(spark, folder)
    docs = c.files.where(F.col("kind") == "document")
    lines = c.corpus_lines.select("doc_id", "landing_id", "line_offset")
    return ix.documents_without_terms(docs, lines, c.tokens, c.term_counts)


def search_all_terms(
    spark: SparkSession, folder: str, query: str = DEFAULT_SEARCH_QUERY, index_dir: str | None = None
) -> DataFrame:
    """Current documents containing every term of ``query`` after the text chain.

    ``index_dir`` names a folder that ``index_corpus_folder`` wrote; without it the corpus
    is indexed first.
    """
    postings = spark.read.parquet(f"{index_dir.rstrip('/')}/postings") if index_dir else None
    return corpus(spark, folder).search(query, postings)


def _document_words(documents: DataFrame, stop_list: DataFrame) -> DataFrame:
    return tc.remove_stop_words(tc.words_of(documents, "text", "doc_id"), stop_list)


def rank_documents_for_queries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` documents most similar to each text of the benchmark table, by shared terms."""
    stop_list = tc.read_stop_list(read_table(spark, folder, "stop_words"))
    documents = spread(read_table(spark, folder, "documents").where("doc_id is not null").select("doc_id", "text"), "doc_id")
    asked = read_table(spark, folder, "benchmark").where("item_id is not null").select(F.col("item_id").alias("doc_id"), "text")
    query_terms = ix.postings_from_words(_document_words(asked, stop_list)).withColumnRenamed("doc_id", "query_id")
    ranked = ranking.rank_documents(ix.postings_from_words(_document_words(documents, stop_list)), query_terms, k)
    return ranked.withColumnRenamed("query_id", "item_id")


def word_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Unstemmed index of the documents table: documents containing each kept word."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    stop_list = tc.read_stop_list(read_table(spark, folder, "stop_words"))
    return ix.word_document_index(_document_words(documents, stop_list))


def term_vectors_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Each term of the documents table as a 0/1 vector over all documents in id order."""
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    stop_list = tc.read_stop_list(read_table(spark, folder, "stop_words"))
    kept = _document_words(documents, stop_list)
    pairs = ix.postings_from_words(kept)
    positions = ix.dense_positions(documents.select("doc_id"))
    n_dims = documents.select("doc_id").distinct().count()
    with_pos = pairs.join(positions, "doc_id").select("term", "position")
    return ix.dense_vectors(with_pos, n_dims)


def stem_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each document with every letter run replaced by its lower-case stem.

    Each text is cut into letter runs and other runs, stemmed and joined again within its
    own row, so no piece of text is shuffled.  Null text stays null.
    """
    documents = spread(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    return documents.select("doc_id", stem_text(F.col("text")).alias("stemmed_text"))
