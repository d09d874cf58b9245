"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered 0..n-1 in key order.  A keyed Feistel network permutes a power-of-four
domain that covers those numbers, and cycle walking (permuting again while the result is
outside 0..n-1) turns it into a permutation of exactly 0..n-1.  The permuted number p gives
``shard = p % shards`` and ``slot = p // shards``, so the place of any row, and the row at
any place, can be computed from the seed without a lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.operators.ordering import number_rows

ROUNDS = 4


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser (multiply and xor-shift) used as the Feistel round function."""
    x = (values + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _round_keys(seed: int) -> list[int]:
    return [(seed * 0x2545F4914F6CDD1D + (i + 1) * 0x632BE59BD9B4E019) % 2**64 for i in range(ROUNDS)]


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Permuted position of each row number in 0..n-1."""
    return _walk(numbers, n, _round_keys(seed), _half_bits(n), _forward)


def invert(positions: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Row number at each permuted position, the inverse of :func:`permute`."""
    return _walk(positions, n, _round_keys(seed), _half_bits(n), _backward)


def _forward(x: np.ndarray, keys: list[int], half: int) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for key in keys:
        left, right = right, left ^ (_mix(right, key) & mask)
    return (left << np.uint64(half)) | right


def _backward(x: np.ndarray, keys: list[int], half: int) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for key in reversed(keys):
        left, right = right ^ (_mix(left, key) & mask), left
    return (left << np.uint64(half)) | right


def _walk(values, n, keys, half, step) -> np.ndarray:
    out = step(np.asarray(values, dtype=np.uint64), keys, half)
    outside = np.flatnonzero(out >= n)
    while outside.size:
        out[outside] = step(out[outside], keys, half)
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards, in shuffled order.

    Returns ``(id, size, text_crc32, law, shard, slot, grown_shard)``.  ``size`` is the
    UTF-8 length of the text plus 16 bytes of record overhead and ``text_crc32`` its
    checksum; a null text counts as empty.  Shard row counts differ by one at most (law
    ``rows``) and slots run from 0 without gaps.  ``grown_shard`` is null, since adding a
    shard moves rows between the old ones under this law.

    Rows are numbered by id, then checksum and size; repeated rows keep a place each and
    null ids come first.  An empty table gives an empty result.  Only the id and two
    numbers per row are sorted, never the texts.
    """
    raw = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    narrow = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    numbered = number_rows(narrow, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "row_no")
    n = numbered.count()

    @F.pandas_udf("long")
    def position(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), n, seed))

    return numbered.withColumn("_position", position("row_no")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.pmod("_position", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_position div {int(shards)}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
