"""Find benchmark items inside training texts, allowing a few edits.

An item that occurs with at most k edits keeps at least one of any k + 1 pieces intact
(pigeonhole), so exact piece hits find every candidate place.  Each candidate is then
checked with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.llm.text_batches import slices

# Items are searched in blocks, so that one block's search automaton fits in every task.
BLOCK_CHARS = 2_000_000

_MATCHES = "doc_id long, item_id long, distance int"


def normalise(text: str) -> str:
    """Lower case with single spaces between words; what is compared."""
    return " ".join(text.lower().split())


def pieces(length: int, edits: int) -> list[tuple[int, int]]:
    """Split 0..length into ``edits + 1`` adjacent pieces of nearly equal size."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def nearest_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some substring of ``text`` (Myers 1999)."""
    equal: dict[str, int] = {}
    for i, c in enumerate(item):
        equal[c] = equal.get(c, 0) | (1 << i)
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = score
    for c in text:
        eq = equal.get(c, 0)
        vertical = eq | minus
        horizontal = (((eq & plus) + plus) ^ plus) | eq
        up = minus | (full & ~(horizontal | plus))
        down = plus & horizontal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = up << 1, down << 1
        plus = (down | ~(vertical | up)) & full
        minus = up & vertical & full
    return best


class ItemSearch:
    """Finds the items of one block in a text."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        import ahocorasick

        self.items = [(item_id, text, int(len(text) * edit_rate)) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            for start, end in pieces(len(text), edits):
                places.setdefault(text[start:end], []).append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """``(item_id, distance)`` of every item within its edit budget, once each."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for at, places in self.automaton.iter(text):
            for n, piece_end in places:
                start = at + 1 - piece_end
                if (n, start) in tried or found.get(n) == 0:
                    continue
                tried.add((n, start))
                _, item, edits = self.items[n]
                window = text[max(0, start - edits) : start + len(item) + edits]
                distance = 0 if item in window else nearest_distance(item, window)
                if distance <= edits:
                    found[n] = min(distance, found.get(n, distance))
        return [(self.items[n][0], distance) for n, distance in sorted(found.items())]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.05,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, distance)`` for every benchmark item found in a text.

    Texts and items are compared in lower case with single spaces.  An item of n characters
    may differ in ``floor(edit_rate * n)`` edits; items under ``min_chars`` characters are
    too short to show a leak and are not searched, nor are null ones.  Each item is
    reported once per row of ``docs``, with its smallest distance found.  Null and empty
    texts match nothing; repeated rows report repeated matches.

    Items are read in blocks of bounded size, one scan of the texts for each block.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.length("text") >= min_chars).select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def scan(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = [(r.item_id, normalise(r.text)) for r in part]
        shared = spark.sparkContext.broadcast([(i, t) for i, t in texts if len(t) >= min_chars])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(shared.value, edit_rate) if shared.value else None
            for batch in slices(batches):
                found = [
                    (doc_id, item_id, distance)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                    if text and finder
                    for item_id, distance in finder.matches(normalise(text))
                ]
                columns = list(zip(*found, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)],
                    ["doc_id", "item_id", "distance"],
                )

        return rows.mapInArrow(search, _MATCHES)

    return reduce(DataFrame.unionByName, (scan(b) for b in range(blocks)))
