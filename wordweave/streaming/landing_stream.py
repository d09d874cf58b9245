"""Structured Streaming over the change log: notices arrive as files in a folder.

Each job reads the landing notices with ``readStream`` (one file per trigger, so notices
are applied in the order their files arrived), joins them with the static lines and
stop list inside ``foreachBatch``, and adds the outcome to a result table.  Result tables
only grow, and readers take each key's latest or smallest row, so a micro-batch that is
stopped midway loses nothing and can be replayed; the streaming checkpoint lets a stopped
job resume where it left off.

The order of arrival never changes the final state: a late notice of an older version
loses to the newer version whenever it lands, and none is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordweave.operators import kmeans as km
from wordweave.operators import text_chain as tc
from wordweave.session import broadcast_if_small, materialize, path_exists
from wordweave.sources import landings as ld
from wordweave.sources.index_store import STATE_SCHEMA, IndexStore, MergeResult

LANDING_SCHEMA = STATE_SCHEMA
LANDING_SCHEMA_COLUMNS = ["path", "landing_id", "event", "size_bytes", "modified_at", "landed_at"]
LABEL_SCHEMA = "term string, cluster_id int, version int"
FIRST_SEEN_SCHEMA = "term string, day date"


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def read_landing_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landing notices as a stream from a folder of Parquet files."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def maintain_index(
    stream: DataFrame,
    lines: DataFrame,
    stop_words: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    before_commit: Callable[[MergeResult], None] | None = None,
) -> IndexStore:
    """Keep a stored index (per-path versions and per-document term counts) current."""
    spark = stream.sparkSession
    store = IndexStore(spark, store_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, lines, stop_words, before_commit)

    _run(stream, apply, checkpoint_dir)
    return store


def document_frequency_of(store: IndexStore) -> DataFrame:
    """term, doc_freq, occurrences over the stored current documents."""
    return store.counts().groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("n").cast("long").alias("occurrences")
    )


def _read_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def maintain_term_labels(
    stream: DataFrame,
    lines: DataFrame,
    stop_words: DataFrame,
    model: DataFrame,
    store_dir: str,
    labels_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Keep every term's cluster label current against a fixed model as files land.

    With each merge, only terms that occur in a re-indexed document (before or after) are
    labelled again.  Documents outside the model add nothing to any centroid's product with a
    term, so only postings in the model's documents are read for it.  Terms that left the index
    are dropped from the result.  Labels are written before the merge counts as done, so a stop
    between the two repeats both.
    """
    spark = stream.sparkSession
    norms = km.cluster_norms(model)
    model_docs = broadcast_if_small(materialize(model.select("doc_id").distinct(), "model-documents"))

    def relabel(result: MergeResult) -> None:
        indexed = result.counts.join(result.affected_docs, "doc_id", "left_semi")
        terms = result.previous_counts.select("term").unionByName(indexed.select("term")).distinct()
        terms = materialize(terms, "changed-terms")
        postings = result.counts.select("term", "doc_id").join(model_docs, "doc_id", "left_semi")
        found = km.assign_terms(postings.join(terms, "term", "left_semi"), model, norms)
        cluster_id = F.coalesce("cluster_id", F.lit(km.unmatched_cluster(norms))).alias("cluster_id")
        last = _read_results(spark, labels_dir, LABEL_SCHEMA).agg(F.max("version")).first()[0]
        version = F.lit(0 if last is None else last + 1)
        fresh = terms.join(found, "term", "left")
        fresh.select("term", cluster_id, version.alias("version")).write.mode("append").parquet(labels_dir)

    store = maintain_index(stream, lines, stop_words, store_dir, checkpoint_dir, relabel)
    labels = _read_results(spark, labels_dir, LABEL_SCHEMA)
    latest = labels.groupBy("term").agg(F.max_by("cluster_id", "version").alias("cluster_id"))
    return latest.join(store.counts().select("term").distinct(), "term", "left_semi")


def maintain_first_seen(
    stream: DataFrame, lines: DataFrame, stop_words: DataFrame, first_seen_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Keep, per term, the UTC day of the earliest landing whose lines contain it.

    Every landed version of a document-named file counts, including versions that are
    later superseded or deleted.  The merge takes a minimum, so replays change nothing.
    """
    spark = stream.sparkSession
    stop_list = tc.read_stop_list(stop_words)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _, doc_id = ld.classify_file_name(ld.file_name_of(F.col("path")))
        notices = (
            batch.where(F.col("event") != "delete")
            .withColumn("doc_id", doc_id)
            .where(F.col("doc_id").isNotNull())
            .select("landing_id", utc_day(F.col("landed_at")).alias("day"))
            .distinct()
        )
        seen_lines = ld.distinct_lines(lines.join(notices.select("landing_id"), "landing_id", "left_semi")).join(
            notices, "landing_id"
        )
        kept = tc.words_of(seen_lines, "line", "day").join(stop_list, "word", "left_anti")
        first_word_day = materialize(kept.groupBy("word").agg(F.min("day").alias("day")), "first-words")
        first = first_word_day.join(tc.vocabulary_of(first_word_day), "word").groupBy("term").agg(F.min("day").alias("day"))
        first.write.mode("append").parquet(first_seen_dir)

    _run(stream, apply, checkpoint_dir)
    seen = _read_results(spark, first_seen_dir, FIRST_SEEN_SCHEMA)
    return seen.groupBy("term").agg(F.min("day").alias("day"))


def vocabulary_growth(first_seen: DataFrame, landings: DataFrame) -> DataFrame:
    """Per UTC day with a landing: new_terms first seen that day and the running total."""
    days = landings.select(utc_day(F.col("landed_at")).alias("day")).distinct()
    new = first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_terms"))
    per_day = days.join(new, "day", "left").select(
        "day", F.coalesce("new_terms", F.lit(0)).cast("long").alias("new_terms")
    )
    running = F.sum("new_terms").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select("day", "new_terms", running.cast("long").alias("total_terms"))
