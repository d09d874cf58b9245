"""Prepares a corpus of documents for training: filters, cleans and tokenizes it in stages.

Each stage reads what the one before it kept, and its decisions take effect at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.llm import jobs
from wordweave.llm.decontamination import find_leaks
from wordweave.llm.jaccard_join import near_duplicate_groups
from wordweave.llm.secret_scan import find_secrets, redact
from wordweave.llm.toxicity import toxicity_column
from wordweave.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity chain rejects."""
    chain = jobs.fit_toxicity(spark, sf_dir, docs)
    scored = docs.withColumn("_toxicity", toxicity_column(docs, chain))
    return scored.where(~F.col("_toxicity.toxic")).select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows, stored with a key each in ``_row``: ids can be missing or shared by texts."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows without an id come last.  Rows that repeat a document, with the same id and text,
    are dropped too.
    """
    keyed = with_row_keys(docs)
    groups = near_duplicate_groups(keyed, id_col="_row").withColumnRenamed("doc_id", "_row")
    # Texts without words are in no group; of these, only repeated rows are dropped.
    wordless = F.col("n_shingles") == 0
    rows = groups.join(keyed.select("_row", "doc_id", F.xxhash64("text").alias("_text")), "_row").select(
        F.when(~wordless, F.col("component_id")).alias("_group"),
        F.when(wordless, F.struct("doc_id", "_text")).alias("_repeated"),
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("_place"),
    )
    kept = rows.groupBy("_group", "_repeated").agg(F.min("_place").alias("_first")).select("_first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, whether or not they have an id."""
    keyed = with_row_keys(docs)
    leaked = find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_row").select(F.col("doc_id").alias("_row"))
    return keyed.join(leaked.distinct(), "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets; all documents stay."""
    clean = redact(find_secrets(docs, to="_secrets"), spans_col="_secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_leaked),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``.

    Every stage's result is stored before the next one starts, so a stage never repeats the
    work of those before it.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
