"""Exact duplicates: one row of every group of equal texts stays.

Most texts occur once or a few times, but a few, such as error pages and empty texts, can make
up a third of a corpus.  Grouping by digest would send all rows of such a text to one task, so
the frequent digests take a way of their own:

* A Misra-Gries summary finds every digest that more than ``n / (limit + 1)`` of the ``n`` rows
  have.  It holds ``limit`` counters at most, in each task and after merging.
* These candidates are verified: their exact counts and the row that stays are combined inside
  the tasks first.  The result has ``limit`` rows at most and is broadcast, which settles all
  their rows where they are.
* The other digests are shuffled and grouped as usual; none of them can fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweave.session import materialize

# Counters for each shuffle partition: a digest without one has at most a quarter of an
# average partition's rows.
COUNTERS_PER_PARTITION = 4


def reduce_counters(counters: dict[bytes, int], limit: int) -> dict[bytes, int]:
    """Misra-Gries step: at most ``limit`` counters stay, lowered by the largest one dropped."""
    if len(counters) <= limit:
        return counters
    sizes = np.fromiter(counters.values(), np.int64, len(counters))
    cut = int(np.partition(sizes, -limit - 1)[-limit - 1])
    return {key: n - cut for key, n in counters.items() if n > cut}


def frequent_digests(digests: DataFrame, limit: int) -> list[bytes]:
    """At most ``limit`` values of ``digest``, among them all that over ``n / (limit + 1)`` rows have."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[bytes, int] = {}
        for batch in batches:
            for value in pc.value_counts(batch.column("digest")).to_pylist():
                counters[value["values"]] = counters.get(value["values"], 0) + value["counts"]
            counters = reduce_counters(counters, limit)
        yield pa.RecordBatch.from_arrays([pa.array(counters.keys(), pa.binary()), pa.array(counters.values(), pa.int64())], ["digest", "n"])

    merged = digests.select("digest").mapInArrow(summarise, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.desc("n"), "digest").limit(limit + 1).collect()
    return list(reduce_counters({bytes(row.digest): row.n for row in top}, limit))


def _mark(rows: DataFrame, limit: int | None) -> DataFrame:
    """Add ``winner`` (id and row key) and ``group_size`` to rows of ``(doc_id, row, digest)``."""
    spark = rows.sparkSession
    limit = limit or COUNTERS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place, size = F.max(F.struct("doc_id", "row")), F.count("*")
    candidates = spark.createDataFrame([(d,) for d in frequent_digests(rows, limit)], "digest binary")
    winners = rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(place.alias("winner"), size.alias("group_size"))
    winners = materialize(winners, "frequent-texts")
    frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    return frequent.unionByName(others.withColumn("winner", place.over(group)).withColumn("group_size", size.over(group)))


def _digest(text_col: str):
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal when all their characters are; a null text counts as empty.  The row with
    the largest id of each group stays (``keep_id``).  Rows without an id stay only where no row
    of the group has one, and of rows that tie, such as repeated ones, one stays.  An empty table
    gives an empty result, and other columns are not used.  ``limit`` is the number of frequent
    texts that are settled without a shuffle, at most.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), _digest(text_col).alias("digest"))
    return _mark(materialize(rows, "text-digests"), limit).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns."""
    stored = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed-documents")
    rows = stored.select(F.col(f"doc.{id_col}").alias("doc_id"), "row", _digest(f"doc.{text_col}").alias("digest"))
    dropped = _mark(rows, limit).where(F.col("row") != F.col("winner.row")).select("row")
    return stored.join(dropped, "row", "left_anti").select("doc.*")
