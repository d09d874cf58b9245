"""Groups of spelling variants: words that differ by one inserted, deleted or replaced character.

An index of variable-length grams finds the pairs without comparing all words:

* The gram dictionary counts how many words hold each gram.  Grams that are too frequent are
  pruned: a word's gram at each position is the shortest one that is not.  So common pieces give
  long grams, rare ones short grams, and the lists of words by gram stay short.
* Which gram starts at a position depends only on the gram's own characters.  An edit therefore
  changes only the grams that it touches, and a word one edit away still has all others.  Each
  word merges its shortest lists until one edit cannot affect them all.  Two of the merged grams
  then lie apart, and their lists alone hold every word in reach.
* The words in these lists are verified by their edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweave.session import materialize

SHORTEST_GRAM = 2
LONGEST_GRAM = 6
# Lists of more words than 2**FREQUENT are pruned.
FREQUENT = 5
# The dictionary has a byte for each remainder of the gram hashes: 16 MB, whatever the number
# of words.  Grams that share a byte count as one, which changes their lengths but no result.
DICTIONARY_BITS = 24
_CHUNK_BITS = 16

_START, _END = "\x02", "\x03"


def gram_hash(gram: str) -> int:
    return xxhash.xxh3_64_intdigest(gram.encode("utf-8", "surrogatepass")) - 2**63


def variable_grams(word: str, levels: np.ndarray, longest: int) -> list[tuple[int, int, int, int]]:
    """``(level, start, end, hash)`` of the gram at each position of a word between two end marks."""
    marked = _START + word + _END
    grams = []
    for start in range(len(marked) - SHORTEST_GRAM + 1):
        for end in range(start + SHORTEST_GRAM, min(start + longest, len(marked)) + 1):
            code = gram_hash(marked[start:end])
            level = int(levels[code % len(levels)])
            if level <= FREQUENT:
                break
        grams.append((level, start, end, code))
    return grams


def lists_to_merge(grams: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The two grams, of the shortest lists, that no single edit affects both."""
    chosen = []
    for gram in sorted(grams):
        chosen.append(gram)
        last, first = max(chosen, key=lambda g: g[1]), min(chosen, key=lambda g: g[2])
        if first[2] <= last[1]:
            return [first, last]
    raise ValueError("every gram of the word can be affected by one edit")


def gram_dictionary(words: DataFrame, longest: int) -> np.ndarray:
    """For each hashed gram, the bit length of the number of words that hold it."""
    size = 1 << DICTIONARY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for word in batch.column("word").to_pylist():
                marked = _START + word + _END
                slots += {
                    gram_hash(marked[start:end]) % size
                    for start in range(len(marked) - SHORTEST_GRAM + 1)
                    for end in range(start + SHORTEST_GRAM, min(start + longest, len(marked)) + 1)
                }
            slot, n = np.unique(np.array(slots, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n.astype(np.int64))], ["slot", "n"])

    def pack(rows: pa.Table) -> pa.Table:
        levels = np.zeros(1 << _CHUNK_BITS, np.uint8)
        slots = rows.column("slot").to_numpy()
        levels[slots % len(levels)] = np.frexp(rows.column("n").to_numpy().astype(np.float64))[1]
        return pa.table({"chunk": [int(slots[0]) >> _CHUNK_BITS], "levels": [levels.tobytes()]}, pa.schema([("chunk", pa.int64()), ("levels", pa.binary())]))

    counted = words.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
    levels = np.ones(size, np.uint8)
    for row in counted.groupBy(F.shiftright("slot", _CHUNK_BITS).alias("chunk")).applyInArrow(pack, "chunk long, levels binary").collect():
        start = row.chunk << _CHUNK_BITS
        levels[start : start + (1 << _CHUNK_BITS)] = np.maximum(np.frombuffer(row.levels, np.uint8), 1)
    return levels


def near_words(words: DataFrame, min_chars: int = 2) -> DataFrame:
    """``(word, near)`` for all ordered pairs of distinct words exactly one edit apart.

    ``words`` has a column ``word`` without repeats; it is read several times.  Words shorter than
    ``min_chars`` (at least 2) and nulls take no part.  A higher ``min_chars`` allows longer grams,
    which is faster.
    """
    if min_chars < 2:
        raise ValueError("min_chars must be at least 2")
    words = words.where(F.length("word") >= min_chars).select("word")
    longest = min(LONGEST_GRAM, min_chars)
    shared = words.sparkSession.sparkContext.broadcast(gram_dictionary(words, longest))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                grams = variable_grams(word, shared.value, longest)
                merged = lists_to_merge(grams)
                rows += [(code, start, word, (level, start, end, code) in merged) for level, start, end, code in grams]
            gram, start, word, merge = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram, pa.int64()), pa.array(start, pa.int32()), pa.array(word, pa.string()), pa.array(merge, pa.bool_())],
                ["gram", "start", "word", "merge"],
            )

    lists = materialize(words.mapInArrow(decompose, "gram long, start int, word string, merge boolean"), "gram-lists")
    a, b = lists.where("merge").alias("a"), lists.alias("b")
    # Each pair is looked for from its smaller word.
    reachable = (
        (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.abs(F.col("a.start") - F.col("b.start")) <= 1)
        & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
    )
    pairs = a.join(b, reachable).where(F.levenshtein("a.word", "b.word", 1) == 1).select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct()
    pairs = materialize(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(words: DataFrame, ratio: int = 5, min_chars: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words`` (``word``, ``n``).

    ``n_near`` counts the words one edit away.  A word's ``form`` is the most frequent of them
    (ties: the smallest in code-point order) if it is at least ``ratio`` times as frequent, else
    null; ``root`` is the last word that following the forms leads to, or the word itself.
    ``ratio`` must exceed 1, so that forms never lead in a circle.  Words must be distinct and
    ``n`` positive.  Words shorter than ``min_chars`` have no near words.  An empty table gives an
    empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be greater than 1")
    words = materialize(words.where("word is not null").select("word", "n"), "counted-words")
    near = near_words(words, min_chars).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    known = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.near", (-F.col("best.less")).alias("near_n"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    known = materialize(known.select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")

    # Every step to a form multiplies n by the ratio, which bounds the steps; each round doubles them.
    largest = known.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(largest, ratio)) + 1
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(docs: DataFrame, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, word)`` for every run of at least ``min_chars`` Latin letters; a null text has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_chars},}}"), 0)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_count: int = 1, min_chars: int = 1) -> DataFrame:
    """``(word, n)`` for the distinct values of ``word`` with enough occurrences and characters."""
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
