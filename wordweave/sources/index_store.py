"""A stored, incrementally maintained index of the landed corpus.

The store is a folder of versions that are only ever added, named by number.  Each holds

* ``counts/`` - (doc_id, term, n, version): the occurrences of each term in the documents that
  the version indexed again, and one row without a term for each of those documents;
* ``state/`` - the notices that became current, one per path.  It is written last, and a
  version counts only once its commit marker exists.

A document's terms are those of its latest version.  A merge that is stopped at any point
therefore changes nothing, and running it again does the whole of it.  A full version, which
readers start from, follows after every COMPACT_AFTER merges; older ones stay on disk.

A merge resolves the stored notices together with the new ones under the latest-modified_at
rule (so late, older versions change nothing) and indexes the documents named by any path
whose current notice changed from all of that document's current files, so a delete removes
only its own file's contribution.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweave.plans.corpus import LandedCorpus
from wordweave.session import broadcast_if_small, list_children, materialize, path_exists
from wordweave.sources import landings as ld

COMPACT_AFTER = 20

STATE_SCHEMA = (
    "path string, landing_id long, event string, size_bytes long, "
    "modified_at timestamp, landed_at timestamp"
)
COUNTS_SCHEMA = "doc_id long, term string, n long, version int"


def _doc_id_of_path(df: DataFrame) -> DataFrame:
    _, doc_id = ld.classify_file_name(ld.file_name_of(F.col("path")))
    return df.withColumn("doc_id", doc_id)


@dataclass
class MergeResult:
    """A merge before it is committed: (doc_id, term, n) rows."""

    affected_docs: DataFrame  # doc_id of every document indexed again
    previous_counts: DataFrame  # the rows of those documents before the merge
    counts: DataFrame  # all rows of the store after the merge


class IndexStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        """Committed versions from the last full one on, oldest first."""
        names = sorted(
            name
            for name in list_children(self.spark, self.path)
            if path_exists(self.spark, f"{self.path}/{name}/state/_SUCCESS")
        )
        full = [i for i, name in enumerate(names) if "-full-" in name]
        return names[full[-1]:] if full else names

    @property
    def exists(self) -> bool:
        return bool(self.versions())

    def _read(self, part: str, versions: list[str], schema: str) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}/{part}" for name in versions])

    def _next_version(self, kind: str) -> tuple[int, str]:
        """Number and folder of a new version; a name is never used twice."""
        versions = self.versions()
        number = int(versions[-1].split("-")[0]) + 1 if versions else 0
        return number, f"{number:08d}-{kind}-{uuid.uuid4().hex}"

    def _write_full(self, counts: DataFrame, state: DataFrame) -> None:
        number, name = self._next_version("full")
        rows = counts.select("doc_id", "term", "n", F.lit(number).alias("version"))
        rows.write.parquet(f"{self.path}/{name}/counts")
        state.write.parquet(f"{self.path}/{name}/state")

    def build(self, corpus: LandedCorpus) -> None:
        """Store the corpus's current notices and term counts in place of what was there."""
        self._write_full(corpus.term_counts, ld.current_versions(corpus.landings))

    def compact(self) -> None:
        """Gather the store's content in one full version."""
        self._write_full(self.counts(), self.state())

    def state(self) -> DataFrame:
        """The current notice of every path seen so far."""
        return ld.current_versions(self._read("state", self.versions(), STATE_SCHEMA))

    def counts(self) -> DataFrame:
        """(doc_id, term, n) of the current documents."""
        return self._counts(self.versions())

    def _counts(self, versions: list[str]) -> DataFrame:
        rows = self._read("counts", versions, COUNTS_SCHEMA)
        latest = rows.where("term is null").groupBy("doc_id").agg(F.max("version").alias("latest"))
        # A document without such a row has not changed since the full version.  This side has one row
        # per changed document, so the counts themselves need no shuffle while it is small.
        current = rows.join(broadcast_if_small(latest), "doc_id", "left").where("version = coalesce(latest, version)")
        return current.where("term is not null").select("doc_id", "term", "n")

    def postings(self) -> DataFrame:
        return self.counts().select("term", "doc_id")

    def merge(
        self,
        new_landings: DataFrame,
        lines: DataFrame,
        stop_words: DataFrame,
        before_commit: Callable[[MergeResult], None] | None = None,
    ) -> None:
        """Merge notices into the store.

        ``before_commit`` brings tables derived from the index up to date.  It runs before the
        merge counts as done, so after a stop both are done again.
        """
        versions, stored = self.versions(), self.state()
        known = stored.join(new_landings.select("path").distinct(), "path", "left_semi").select(*stored.columns)
        merged = ld.current_versions(known.unionByName(new_landings.select(*stored.columns)))
        changed = materialize(merged.join(known, ["path", "landing_id"], "left_anti"), "changed-notices")
        if changed.isEmpty():
            return
        affected = _doc_id_of_path(changed).where("doc_id is not null").select("doc_id").distinct()
        affected = materialize(affected, "affected-documents")

        number, name = self._next_version("part")
        rows = affected.select("doc_id", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("n"))
        any_affected = not affected.isEmpty()
        if any_affected:
            current = _doc_id_of_path(ld.current_versions(stored.unionByName(changed)))
            touched = current.join(affected, "doc_id", "left_semi").drop("doc_id")
            fresh = LandedCorpus(touched, lines, stop_words).term_counts
            rows = rows.unionByName(fresh.select("doc_id", "term", "n"))
        rows.withColumn("version", F.lit(number)).write.parquet(f"{self.path}/{name}/counts")
        if before_commit is not None and any_affected:
            previous = self._counts(versions).join(affected, "doc_id", "left_semi")
            before_commit(MergeResult(affected, previous, self._counts([*versions, name])))
        changed.select(*stored.columns).write.parquet(f"{self.path}/{name}/state")
        if len(versions) >= COMPACT_AFTER:
            self.compact()
