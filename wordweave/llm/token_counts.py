"""Token counts of whole texts without shuffling their words.

Counting needs no token ids, only how many tokens each white-space separated piece becomes.
A table of the corpus's most frequent pieces with their token counts is broadcast; every
other piece is encoded when a worker first meets it and then kept in the worker's cache.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.llm.text_batches import BoundedCache, MAX_KEPT_LENGTH, slices

# Distinct pieces a task counts before it forgets the rare half.
COUNTED_PIECES = 400_000

_worker: dict = {}


def split_pieces(text: str) -> list[str]:
    """Pieces between spaces, tabs and line ends (some may be empty).

    For tokenizers that drop white space, encoding the pieces one by one gives the same
    tokens as encoding the text, because no token spans white space.  Other space
    characters stay inside pieces, where the tokenizer treats them by its own rules.
    """
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def frequent_pieces(docs: DataFrame, size: int, text_col: str = "text") -> list[str]:
    """The ``size`` most frequent pieces, merged from one bounded summary per task.

    Each task sends at most ``size`` pieces with their counts; occurrences never move.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                if text:
                    counts.update(split_pieces(text))
            if len(counts) > COUNTED_PIECES:
                counts = Counter(dict(counts.most_common(COUNTED_PIECES // 2)))
        top = [(w, n) for w, n in counts.most_common(size) if n > 1 and 0 < len(w) <= MAX_KEPT_LENGTH]
        yield pa.RecordBatch.from_pydict(
            {"piece": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    summaries = docs.select(F.col(text_col).alias("text")).mapInArrow(summarise, "piece string, n long")
    top = summaries.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [r.piece for r in top.collect()]


def _cache(model: str, table: dict[str, int]) -> BoundedCache:
    """This worker's tokenizer and cache, kept between tasks that use the same model."""
    key = hash((model, len(table)))
    if _worker.get("key") != key:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _worker["cache"] = BoundedCache(
            lambda piece: len(tokenizer.encode(piece, add_special_tokens=False)), known=table
        )
        _worker["key"] = key
    return _worker["cache"]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    table_size: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: ``(doc_id, n_bytes, n_tokens, over_limit)`` under a tokenizers JSON file.

    The tokenizer must drop white space and split at it.  No begin, end or other special
    token is added; special strings written in a text count as the tokenizer's one token.
    ``table_size`` bounds the broadcast table and changes speed only, never counts.  Null
    and empty texts have 0 tokens, repeated rows give repeated results, and an empty table
    gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = f.read()
    context = docs.sparkSession.sparkContext
    pieces = frequent_pieces(docs, table_size, text_col)
    encode = _cache(model, {})
    shared = context.broadcast((model, {"": 0} | {piece: encode[piece] for piece in pieces}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _cache(*shared.value).__getitem__
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([sum(map(lengths, split_pieces(t))) for t in texts], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > max_tokens
    )
