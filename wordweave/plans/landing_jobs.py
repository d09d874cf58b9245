"""Jobs over the change log: current files, quarantines, stored and incremental indexes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.plans.corpus import LandedCorpus
from wordweave.session import read_table, scratch_path
from wordweave.sources import landings as ld
from wordweave.sources import storage
from wordweave.sources.index_store import IndexStore

# Default moments used by the point-in-time and incremental index jobs.
INDEX_AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MERGE_CUT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_landings")


def current_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's current files, their name class and document id."""
    return ld.current_corpus_files(_landings(spark, folder))


def dedupe_landings(spark: SparkSession, folder: str) -> DataFrame:
    """The change log without repeated notices and with double announcements collapsed."""
    return ld.dedupe_landings(_landings(spark, folder))


def superseded_late_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices that landed after a newer version of their path had landed."""
    return ld.superseded_late_notices(_landings(spark, folder))


def read_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the current documents tagged with their document id."""
    return ld.read_corpus_lines(_landings(spark, folder), read_table(spark, folder, "file_lines"))


def shared_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids named by more than one current file."""
    return ld.shared_doc_ids(_landings(spark, folder))


def reject_bad_file_names(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Current files with invalid names, written to a quarantine table and returned."""
    rejected = ld.reject_bad_file_names(_landings(spark, folder), read_table(spark, folder, "file_lines"))
    path = quarantine_dir or scratch_path(spark, "rejected-files")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orphan_lines(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines whose landing notice is missing: quarantined, then summarised per landing."""
    orphans = ld.orphan_lines(_landings(spark, folder), read_table(spark, folder, "file_lines"))
    path = quarantine_dir or scratch_path(spark, "orphan-lines")
    orphans.write.mode("overwrite").parquet(path)
    return ld.orphan_line_summary(spark.read.parquet(path))


def index_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = INDEX_AS_OF) -> DataFrame:
    """Postings of the corpus as it stood at ``as_of``."""
    return LandedCorpus.from_folder(spark, folder).as_of(as_of).postings


def index_corpus_folder(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the binary inverted index of the landed corpus.

    Hidden files are skipped, invalid names are quarantined (not fatal), the stop list is
    loaded once, and the postings table replaces any earlier output.
    """
    out = (output_dir or scratch_path(spark, "index")).rstrip("/")
    c = LandedCorpus.from_folder(spark, folder)
    rejected = ld.reject_bad_file_names(c.landings, c.lines)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    return storage.write_postings(c.postings, f"{out}/postings")


def index_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the postings to a folder and read them back unchanged."""
    c = LandedCorpus.from_folder(spark, folder)
    return storage.write_postings(c.postings, scratch_path(spark, "postings"))


# Incremental index -------------------------------------------------------------------


def update_index_from_landings(
    spark: SparkSession, folder: str, cut: dt.datetime = MERGE_CUT, store_dir: str | None = None
) -> DataFrame:
    """Index the notices landed before ``cut``, then merge the later ones into that table.

    The stored table keeps per-path current versions between runs, and a merge rewrites
    only the buckets of the documents it touches; rerunning it changes nothing.
    """
    store = IndexStore(spark, store_dir or scratch_path(spark, "incremental-index"))
    c = LandedCorpus.from_folder(spark, folder)
    cut_ts = F.lit(cut).cast("timestamp")
    if not store.exists:
        store.build(LandedCorpus(c.landings.where(F.col("landed_at") < cut_ts), c.lines, c.stop_words))
    store.merge(c.landings.where(F.col("landed_at") >= cut_ts), c.lines, c.stop_words)
    return store.postings()
