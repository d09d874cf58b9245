"""Exact top-k inner-product search over an impact-ordered index.

Vectors are dealt into blocks.  A block's postings (dimension, vector, impact) are grouped
into segments by quantised impact: the bit length of the component's magnitude.  Queries
process whole segments from the largest impacts down, adding up partial scores.  What the
unread segments can still add to a vector is bounded by the norm of its unread components
times the norm of the query (Cauchy-Schwarz).  Reading stops for a query only when that
bound proves that few vectors can still be among its k best; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweave.session import materialize

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
# Queries scored at a time, and the share of a block that is cheaper to rescore than to bound.
QUERY_SLICE = 128
RESCORE_SHARE = 1 / 64

_RESULT = "query_id long, vec_id long, score long"


def impact_segments(vectors: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(level, positions, impacts)`` by falling level; positions index the flat matrix."""
    flat = vectors.ravel()
    used = np.flatnonzero(flat)
    level = np.frexp(np.abs(flat[used]).astype(np.float64))[1]
    return [(int(b), used[level == b], flat[used[level == b]]) for b in np.unique(level)[::-1]]


def block_top_k(
    queries: np.ndarray, query_ids: np.ndarray, segments: list, ids: np.ndarray, width: int, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best vectors of one block: ``(query_id, vec_ids, scores)``."""
    exact = np.zeros((len(ids), width), np.int64)
    slabs, rests = [], []
    for _, positions, impacts in segments:
        slab = np.zeros((len(ids), width))
        slab.ravel()[positions] = impacts
        slabs.append(slab)
        exact.ravel()[positions] = impacts
    rest = np.zeros(len(ids))
    for slab in reversed(slabs):
        rests.append(np.sqrt(rest))
        rest = rest + np.einsum("ij,ij->i", slab, slab)
    rests.reverse()
    few = max(4 * k, int(len(ids) * RESCORE_SHARE))
    for start in range(0, len(queries), QUERY_SLICE):
        part, part_ids = queries[start : start + QUERY_SLICE], query_ids[start : start + QUERY_SLICE]
        weights = part.astype(np.float64)
        norms = np.linalg.norm(weights, axis=1)
        scores = np.zeros((len(part), len(ids)))
        active = np.arange(len(part))
        members: dict[int, np.ndarray] = {}
        for slab, rest in zip(slabs, rests, strict=True):
            scores[active] += weights[active] @ slab.T
            still = []
            for q in active:
                # The margin covers rounding in the floating-point sums.
                slack = rest * norms[q] * (1 + 1e-9) + 1e-6 + 1e-9 * np.abs(scores[q])
                lower = np.where(ids == part_ids[q], -np.inf, scores[q] - slack)
                floor = np.partition(lower, -k)[-k] if len(ids) > k else -np.inf
                possible = np.flatnonzero((scores[q] + slack >= floor) & (ids != part_ids[q]))
                members[q] = possible
                if len(possible) > few:
                    still.append(q)
            active = np.array(still, dtype=np.int64)
            if not len(active):
                break
        for q in range(len(part)):
            possible = members.get(q, np.flatnonzero(ids != part_ids[q]))
            full = exact[possible] @ part[q]
            best = np.lexsort((ids[possible], -full))[:k]
            yield int(part_ids[q]), ids[possible][best], full[best]


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` vectors with the largest inner products, other than its own id.

    Both inputs hold integer vectors (``array<bigint>``).  Returns ``(query_id, rank,
    vec_id, score)``; ties go to the smaller id, and a query with fewer than ``k`` others
    gets all of them.  Shorter vectors count as padded with zeros.  Rows with a null id,
    a null vector or a null component take no part.  Of several rows with one id the
    greatest vector counts.  Scores must fit in 64 bits.
    """
    def clean(df: DataFrame) -> DataFrame:
        usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull()) & F.col(id_col).isNotNull()
        return df.where(usable).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(vector_col).alias("v"))

    index_rows, query_rows = materialize(clean(vectors), "search-vectors"), materialize(clean(queries), "search-queries")
    n, width = index_rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    n_queries, query_width = query_rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, query_width, 1)
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        out = np.zeros((len(column), width), np.int64)
        for i, v in enumerate(column.to_pylist()):
            out[i, : len(v)] = v
        return out

    def build(rows: pa.Table) -> pa.Table:
        ids, values = rows.column("id").to_numpy(), matrix(rows.column("v"))
        segments = impact_segments(values)
        block = rows.column("block")[0].as_py()
        return pa.table({
            "block": pa.array([block] * (len(segments) + 1), pa.int64()),
            "level": pa.array([-1] + [level for level, _, _ in segments], pa.int32()),
            "positions": pa.array([ids.tobytes()] + [p.astype(np.int32).tobytes() for _, p, _ in segments], pa.binary()),
            "impacts": pa.array([b""] + [v.tobytes() for _, _, v in segments], pa.binary()),
        })

    def search(query: pa.Table, index: pa.Table) -> pa.Table:
        found = []
        if query.num_rows and index.num_rows:
            rows = sorted(index.to_pylist(), key=lambda r: -r["level"])
            ids = next(np.frombuffer(r["positions"], np.int64) for r in rows if r["level"] == -1)
            segments = [
                (r["level"], np.frombuffer(r["positions"], np.int32), np.frombuffer(r["impacts"], np.int64))
                for r in rows
                if r["level"] != -1
            ]
            found = list(block_top_k(matrix(query.column("v")), query.column("id").to_numpy(), segments, ids, width, k))
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([v for _, v, _ in found] or [np.zeros(0, np.int64)])),
            "score": pa.array(np.concatenate([s for _, _, s in found] or [np.zeros(0, np.int64)])),
        })

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    every_query_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    index = (
        index_rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("block")
        .applyInArrow(build, "block long, level int, positions binary, impacts binary")
        .withColumn("query_block", every_query_block)
    )
    asked = query_rows.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).withColumn("block", every_block)
    best = asked.groupBy("block", "query_block").cogroup(index.groupBy("block", "query_block")).applyInArrow(search, _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(column: str, scale: int = 256):
    """``floor(scale * x)`` of every component, or null if any is null or not finite."""
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))
