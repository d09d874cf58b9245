"""The corpus folder as a change log.

Files land in a folder and each landing leaves a notice (``file_landings``: landing_id,
path, event, size_bytes, modified_at, landed_at); the lines of each landed version are
in ``file_lines`` (landing_id, line_offset, line).  Notices can repeat, arrive late and
out of order, and the same version can be announced twice.  These jobs resolve the log
into the folder's current state and expose the current documents' lines.

Per-path resolution is a ``groupBy(path)`` with ``max(struct(...))``: it aggregates
partially on the map side, so a path with a huge number of notices never lands whole in
one task, unlike a window over the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A document file name: ASCII digits, one dot, a non-empty extension without dots.
DOCUMENT_NAME_PATTERN = "^([0-9]+)\\.[^.]+\\z"

LANDING_COLUMNS = ["landing_id", "path", "event", "size_bytes", "modified_at", "landed_at"]


def distinct_notices(landings: DataFrame) -> DataFrame:
    """One row per landing_id.

    Rows equal in landing_id are whole copies, so a plain distinct is enough; it runs as a
    hash aggregate with map-side combining.
    """
    return landings.distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (landing_id, line_offset): replayed line rows are whole copies.

    A distinct over all columns hashes on the full row, so even one huge file spreads over
    every task, and needs no sort.
    """
    return lines.select("landing_id", "line_offset", "line").distinct()


def dedupe_landings(landings: DataFrame) -> DataFrame:
    """Collapse repeated notices and versions announced twice.

    Notices equal in path, event, modified_at and size_bytes (null equal to null) are one
    version; it keeps the larger landing_id and the earliest landed_at.  Idempotent.
    """
    keys = ["path", "event", "modified_at", "size_bytes"]
    return (
        landings.groupBy(*keys)
        .agg(F.max("landing_id").alias("landing_id"), F.min("landed_at").alias("landed_at"))
        .select(*LANDING_COLUMNS)
    )


def file_name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def classify_file_name(name: Column) -> tuple[Column, Column]:
    """(kind, doc_id) of a file name: 'hidden', 'document' (with its id) or 'invalid'."""
    digits = F.regexp_extract(name, DOCUMENT_NAME_PATTERN, 1)
    doc_id = F.when(name.rlike(DOCUMENT_NAME_PATTERN), digits.try_cast("bigint"))
    hidden = name.startswith("_") | name.startswith(".")
    kind = (
        F.when(hidden, F.lit("hidden"))
        .when(doc_id.isNotNull(), F.lit("document"))
        .otherwise(F.lit("invalid"))
    )
    return kind, F.when(kind == "document", doc_id)


def current_versions(landings: DataFrame) -> DataFrame:
    """Per path, its current notice: latest modified_at, ties to the larger landing_id.

    Includes paths whose current notice is a delete (event = 'delete').
    """
    latest = F.max(
        F.struct(
            F.col("modified_at"),
            F.col("landing_id"),
            F.col("event"),
            F.col("size_bytes"),
            F.col("landed_at"),
        )
    )
    return (
        landings.groupBy("path")
        .agg(latest.alias("v"))
        .select(
            "path",
            F.col("v.landing_id").alias("landing_id"),
            F.col("v.event").alias("event"),
            F.col("v.size_bytes").alias("size_bytes"),
            F.col("v.modified_at").alias("modified_at"),
            F.col("v.landed_at").alias("landed_at"),
        )
    )


def current_corpus_files(landings: DataFrame) -> DataFrame:
    """The folder's current files with their name class and document id.

    Columns: path, file_name, kind, doc_id, landing_id, modified_at, size_bytes.
    Late or out-of-order landings never let an older version win; deleted paths are absent.
    """
    current = current_versions(landings).where(F.col("event") != "delete")
    name = file_name_of(F.col("path"))
    kind, doc_id = classify_file_name(name)
    return current.select(
        "path",
        name.alias("file_name"),
        kind.alias("kind"),
        doc_id.alias("doc_id"),
        "landing_id",
        "modified_at",
        "size_bytes",
    )


def current_documents(landings: DataFrame) -> DataFrame:
    """(path, landing_id, doc_id) of current files with a valid document name."""
    return (
        current_corpus_files(landings)
        .where(F.col("kind") == "document")
        .select("path", "landing_id", "doc_id")
    )


def current_lines(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``read_corpus_lines`` with replayed copies, for results that copies don't change."""
    docs = current_documents(landings).select("landing_id", "doc_id")
    joined = lines.select("landing_id", "line_offset", "line").join(docs, "landing_id")
    return joined.select("doc_id", "landing_id", "line_offset", "line")


def read_corpus_lines(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the current documents: doc_id, landing_id, line_offset, line.

    Replayed line rows count once; lines of hidden, invalid, superseded or deleted files
    and of landings missing from the log are left out.  Two paths naming one doc_id both
    contribute under their own landing.

    Lines are first matched to the current landings, so lines of superseded versions (and
    of landings outside a small incremental batch) are never de-duplicated at all.  That
    side has one row per current file and comes out of a shuffle, so adaptive execution
    sees its real size and broadcasts it when small; otherwise the join is shuffled and a
    hot landing is split by the skew-join handling.  Each landing names one document, so a
    distinct over the joined rows removes exactly the replayed copies; it hashes the whole
    row, which spreads even a huge file over every task.
    """
    return current_lines(landings, lines).distinct()


def shared_doc_ids(landings: DataFrame) -> DataFrame:
    """Document ids named by two or more current paths: doc_id, n_paths, paths (sorted)."""
    return (
        current_documents(landings)
        .groupBy("doc_id")
        .agg(F.count("path").alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("n_paths") >= 2)
    )


def reject_bad_file_names(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Current files whose names give no document id, with their distinct line count."""
    invalid = (
        current_corpus_files(landings)
        .where(F.col("kind") == "invalid")
        .select("path", "file_name", "landing_id")
    )
    counts = (
        distinct_lines(lines.join(invalid.select("landing_id"), "landing_id", "left_semi"))
        .groupBy("landing_id")
        .agg(F.count("line_offset").alias("n_lines"))
    )
    return invalid.join(counts, "landing_id", "left").select(
        "path", "file_name", "landing_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")
    )


def orphan_lines(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose landing has no notice in the log (to be quarantined)."""
    return distinct_lines(lines.join(landings.select("landing_id").distinct(), "landing_id", "left_anti"))


def orphan_line_summary(orphans: DataFrame) -> DataFrame:
    """Per orphan landing: n_lines (distinct offsets) and n_bytes (UTF-8 bytes + 1 each)."""
    return orphans.groupBy("landing_id").agg(
        F.count("line_offset").alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("n_bytes"),
    )


def superseded_late_notices(landings: DataFrame) -> DataFrame:
    """Notices that landed after a newer version of the same path had already landed.

    For each such notice: path, landing_id, modified_at, and lag_seconds from the earliest
    landing of a newer version to its own landing (whole seconds, rounded down).

    Per path, notices are ordered by version (modified_at, landing_id); a notice is late
    when the earliest landed_at among strictly newer versions precedes its own landed_at.
    That is a suffix minimum over the version order, computed with a window per path.
    """
    from pyspark.sql import Window

    notices = distinct_notices(landings)
    newer = (
        Window.partitionBy("path")
        .orderBy(F.col("modified_at").desc(), F.col("landing_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_newer = notices.withColumn("first_newer_landing", F.min("landed_at").over(newer))
    late = with_newer.where(F.col("first_newer_landing") < F.col("landed_at"))
    lag = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("first_newer_landing")) / F.lit(1_000_000)
    ).cast("long")
    return late.select("path", "landing_id", "modified_at", lag.alias("lag_seconds"))


def landings_as_of(landings: DataFrame, as_of) -> DataFrame:
    """The log as it stood at ``as_of``: only notices with landed_at <= as_of."""
    return landings.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
