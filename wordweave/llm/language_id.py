"""Language identification by prediction by partial matching (PPM) over bytes.

Each language gets a context tree of order 3: how often each byte followed each context of
up to three bytes in its labelled texts.  A byte's code length is minus log2 of its
probability under the longest known context; a byte not seen there pays that context's
escape probability and is coded under the next shorter context, down to a uniform choice.
The language whose frozen tree codes a text in the fewest bits is predicted.

The trees are stored as one table of corrections, which only holds what a language has seen.
A byte starts at the 8 bits of a uniform choice.  Every known context adds the bits of its
escape, and every byte seen after it takes back that escape and the code under the shorter
context.  The sum over all lengths is the code length that a walk through the tree gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordweave.llm.text_batches import slices
from wordweave.session import materialize

ORDER = 3
UNDETERMINED = "und"
# Corrections that a worker holds at a time; larger models are applied in several passes.
BLOCK_ENTRIES = 2_000_000
# Bytes of a text that are coded at a time.
STRETCH = 1 << 18

# Case, digits, ASCII punctuation and white space say little about the language: letters are
# lower-cased and all else below 0x80 becomes a space.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)

# Folded bytes are 32 or more, so a smaller first byte tells shorter keys from 4-grams.
_SEEN = [1 << 24, 2 << 24, 3 << 24, 0]
_ESCAPE = [4 << 24, 5 << 24, 6 << 24, 7 << 24]


def _fold(text: str) -> np.ndarray:
    """Folded bytes after ``ORDER`` spaces, so that the first byte has a full context."""
    raw = np.frombuffer(b" " * ORDER + text.encode(), np.uint8)
    return _FOLDED[raw]


def _grams(codes: np.ndarray) -> np.ndarray:
    """Each byte together with the three before it, as one 32-bit number."""
    wide = codes.astype(np.uint32)
    return (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


def gram_counts(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, gram, n)``: counts of byte 4-grams in all labelled texts, combined per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if text:
                    by_lang.setdefault(lang, []).append(_grams(_fold(text)))
            for lang, grams in by_lang.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def corrections(counts: DataFrame) -> DataFrame:
    """``(lang, key, bits)``: the context trees of all languages from their 4-gram counts.

    A context that saw ``total`` bytes of ``kinds`` kinds gives a byte seen ``n`` times the
    probability n / (total + kinds) and escapes with probability kinds / (total + kinds).
    """
    lengths = range(ORDER + 1)
    grams = F.array(*(F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("value")) for k in lengths))
    context = Window.partitionBy("lang", "length", "context")
    total = F.sum("n").over(context) + F.count("*").over(context)
    seen = (
        counts.select("lang", "n", F.inline(grams))
        .groupBy("lang", "length", "value")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("value", 8))
        .select(
            "lang", "length", "value", "context",
            F.log2(total / F.col("n")).alias("code"),
            F.log2(total / F.count("*").over(context)).alias("escape"),
            (F.col("value") == F.min("value").over(context)).alias("first"),
        )
    )
    seen = materialize(seen, "seen-bytes")
    marked = lambda marks: F.get(F.array(*(F.lit(m).cast("long") for m in marks)), F.col("length"))
    shorter = seen.select("lang", (F.col("length") + 1).alias("length"), F.col("value").alias("suffix"), F.col("code").alias("before"))
    suffix = F.expr("value & (shiftleft(1L, 8 * length) - 1)")
    known = seen.withColumn("suffix", suffix).join(shorter, ["lang", "length", "suffix"], "left")
    bits = F.col("code") - F.col("escape") - F.coalesce("before", F.lit(8.0))
    escapes = seen.where("first").select("lang", (F.col("context") + marked(_ESCAPE)).alias("key"), F.col("escape").alias("bits"))
    return known.select("lang", (F.col("value") + marked(_SEEN)).alias("key"), bits.alias("bits")).unionByName(escapes)


@dataclass
class LanguageModel:
    """The stored corrections ``(lang, key, bits)``, their number, and the languages by name."""

    languages: list[str]
    table: DataFrame
    entries: int


def fit_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Fit context trees on all labelled texts; rows without a language or text are ignored.

    Every 4-gram of every text counts and is kept, so the model grows with the corpus, and a
    language's tree depends on its own texts only.
    """
    counts = materialize(gram_counts(labelled, lang_col, text_col), "gram-counts")
    table = materialize(corrections(counts), "context-trees")
    languages = [r.lang for r in table.where(F.col("key") == _ESCAPE[0]).select("lang").orderBy("lang").collect()]
    return LanguageModel(languages, table, table.count())


class CorrectionBlock:
    """A part of the corrections, sorted by key; a key has one entry for each language that knows it."""

    def __init__(self, entries: pa.Table, languages: int):
        key = entries.column("key").to_numpy().astype(np.uint32)
        order = np.argsort(key, kind="stable")
        self.keys, first = np.unique(key[order], return_index=True)
        self.start = np.append(first, len(key))
        self.lang = entries.column("lang").to_numpy()[order]
        self.bits = entries.column("bits").to_numpy()[order]
        self.languages = languages

    def code_length(self, text: str) -> np.ndarray:
        """This block's part of the bits that each language's tree needs for the text."""
        total = np.zeros(self.languages)
        if not len(self.keys):
            return total
        codes = _fold(text)
        for start in range(0, len(codes) - ORDER, STRETCH):
            gram, n = np.unique(_grams(codes[start : start + STRETCH + ORDER]), return_counts=True)
            for length in range(ORDER + 1):
                seen = gram & np.uint32((1 << 8 * (length + 1)) - 1)
                self._add(total, seen + np.uint32(_SEEN[length]), n)
                self._add(total, (seen >> 8) + np.uint32(_ESCAPE[length]), n)
        return total

    def _add(self, total: np.ndarray, keys: np.ndarray, n: np.ndarray) -> None:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        at, n = at[hit], n[hit]
        size = self.start[at + 1] - self.start[at]
        entry = np.repeat(self.start[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
        total += np.bincount(self.lang[entry], np.repeat(n, size) * self.bits[entry], self.languages)


def _add_code_lengths(rows: DataFrame, block: CorrectionBlock, keep_text: bool) -> DataFrame:
    """Add the block's part to the column ``bits``."""
    shared = rows.sparkSession.sparkContext.broadcast(block)
    kept = ["doc_id", "lettered", "bits", *(["text"] if keep_text else [])]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [shared.value.code_length(text or "") for text in batch.column("text").to_pylist()]
            before = batch.column("bits").to_pylist()
            bits = pa.array([(p + b).tolist() for p, b in zip(parts, before, strict=True)], pa.list_(pa.float64()))
            columns = {"doc_id": batch.column("doc_id"), "lettered": batch.column("lettered"), "bits": bits, "text": batch.column("text")}
            yield pa.RecordBatch.from_arrays([columns[c] for c in kept], kept)

    return rows.mapInArrow(add, rows.select(*kept).schema)


def predict_language(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every whole text.

    ``score`` is the predicted language's share of the probability, given the code lengths
    and equal priors.  Texts that are null or without a letter, and all texts if the model
    knows no language, get ``und`` and score 0.  Ties go to the first language by name.
    Repeated rows give repeated results, and an empty table an empty one.

    A model of more than ``block_entries`` corrections is applied in blocks of about that
    size, one pass over the texts each, so that workers never hold all of it.
    """
    names = F.array(*map(F.lit, model.languages)).cast("array<string>")
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
        F.array_repeat(F.lit(0.0), len(model.languages)).alias("bits"),
        text.alias("text"),
    )
    blocks = -(-model.entries // block_entries)
    for b in range(blocks):
        entries = model.table.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == b)
        entries = entries.select("key", (F.array_position(names, F.col("lang")) - 1).cast("int").alias("lang"), F.col("bits").cast("float"))
        last = b == blocks - 1
        rows = _add_code_lengths(rows, CorrectionBlock(entries.toArrow(), len(model.languages)), keep_text=not last)
        if not last:
            rows = materialize(rows, "code-lengths")
    fewest = F.array_min("bits")
    share = 1 / F.aggregate(F.transform("bits", lambda b: F.pow(F.lit(2.0), fewest - b)), F.lit(0.0), lambda x, y: x + y)
    found = F.col("lettered") & F.lit(bool(model.languages))
    return rows.select(
        "doc_id",
        F.when(found, F.get(names, (F.array_position("bits", fewest) - 1).cast("int"))).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(found, share).otherwise(0.0).alias("score"),
    )
