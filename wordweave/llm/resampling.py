"""Quality selection by importance resampling with hashed n-gram models.

Two bag-of-n-grams models over the same hash buckets describe the target (texts known to be
good) and the raw corpus.  A text's importance weight is the ratio of its probabilities
under the two; Gumbel top-k then draws texts without replacement in proportion to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.llm.text_batches import BoundedCache, slices
from wordweave.operators.ordering import number_rows

BUCKETS = 10_000
_UNIT = re.compile(r"[^\W_]+|[^\w\s]|_")
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes() -> BoundedCache:
    return BoundedCache(lambda word: xxhash.xxh3_64_intdigest(word))


def _buckets(text: str, hashes: BoundedCache) -> np.ndarray:
    """Hash buckets of the text's single units (words and marks) and of pairs in a row."""
    units = _UNIT.findall(text.lower())
    codes = np.fromiter(map(hashes.__getitem__, units), np.uint64, len(units))
    pairs = (codes[:-1] * _PAIR) ^ codes[1:]
    pairs ^= pairs >> np.uint64(29)
    return np.concatenate([codes % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)]).astype(np.int64)


def bucket_counts(docs: DataFrame, weight_col: str, text_col: str = "text") -> DataFrame:
    """``(bucket, raw, target)``: n-gram counts over all texts, and over those whose
    ``weight_col`` is true.  Each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _word_hashes()
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist(), strict=True):
                if text:
                    found = np.bincount(_buckets(text, hashes), minlength=BUCKETS)
                    raw += found
                    if good:
                        target += found
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(weight_col).alias("good"))
    counts = rows.mapInArrow(count, "bucket long, raw long, target long")
    return counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def fit_weights(docs: DataFrame, good_col: str, text_col: str = "text") -> np.ndarray:
    """Log ratio of target to raw probability for each hash bucket, with add-one smoothing."""
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in bucket_counts(docs, good_col, text_col).collect():
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def resample(
    docs: DataFrame, weights: np.ndarray, share: float, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``share`` of the rows by importance: ``(doc_id, log_weight, draw, kept)``.

    ``draw`` is the log weight plus Gumbel noise taken from the seed, the id and the text;
    the rows with the largest draws are kept, ceil(share * rows) of them, ties to the
    smaller id.  Null and empty texts have log weight 0.  Every row is returned, repeated
    rows included; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ratio = _word_hashes(), shared.value
        for batch in slices(batches):
            scores = [float(ratio[_buckets(t, hashes)].sum()) if t else 0.0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("noise"), pa.array(scores, pa.float64())],
                ["doc_id", "noise", "log_weight"],
            )

    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), uniform.alias("noise"))
    drawn = rows.mapInArrow(score, "doc_id long, noise double, log_weight double").select(
        "doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("noise"))).alias("draw")
    )
    ranked = number_rows(drawn, [F.col("draw").desc(), F.col("doc_id")], "rank")
    return ranked.select("doc_id", "log_weight", "draw", (F.col("rank") < F.lit(share) * ranked.count()).alias("kept"))
