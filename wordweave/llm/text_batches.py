"""Shared helpers for jobs that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

# Longer strings are rarely repeated, so they are computed each time instead of being kept.
MAX_KEPT_LENGTH = 64


class BoundedCache(dict):
    """A dictionary that computes missing values and holds at most ``limit`` of them.

    Starts from ``known``; when full it falls back to ``known`` and fills up again, so a
    worker's memory does not grow with the number of distinct words it meets.
    """

    def __init__(self, compute: Callable, limit: int = 600_000, known: dict | None = None):
        super().__init__(known or {})
        self._compute = compute
        self._known = known or {}
        self._limit = limit + len(self._known)

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= MAX_KEPT_LENGTH:
            if len(self) >= self._limit:
                self.clear()
                self.update(self._known)
            self[key] = value
        return value


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20, max_rows: int = 1 << 30
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one slice has ``max_rows`` and strings of about ``max_bytes`` at most."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = min(batch.num_rows - start, max_rows)
            while rows > 1 and batch.slice(start, rows).column(column).nbytes > max_bytes:
                rows = (rows + 1) // 2
            yield batch.slice(start, rows)
            start += rows
        # Workers live on between tasks; without this they would keep each stage's peak.
        pa.default_memory_pool().release_unused()
