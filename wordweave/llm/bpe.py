"""Byte-level BPE encoding through a table of distinct words, and decoding through pieces.

Encoding splits texts into blocks of a few megabytes.  Each block sends its distinct words,
dealt by word, to tasks that encode every distinct word once; the token ids come back to
the block in the order in which the words left, and each text takes its words' ids by
position.  Decoding joins every id with its piece; that table has one row per vocabulary
entry, so it is shipped to every task.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordweave.llm.text_batches import BoundedCache, slices

# Unicode white space, as the tokenizers' \s matches it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word keeps the white space before it.  Byte-level tokenizers always split where a run of
# white space begins, so words encode independently of their neighbours.
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Text in one block, at most.  Smaller blocks need less memory but repeat more words.
BLOCK_BYTES = 8 << 20

# Texts decoded at a time within a batch.
DECODED_ROWS = 500

# Payload rows of a block: its texts, or the words or ids of one group of words.
_TEXTS = -1
_PAYLOAD = "block long, part int, payload binary"


def split_words(text: str) -> list[str]:
    """Words with their leading white space; joined, they give back the text."""
    return _WORD.findall(text)


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def _flat(encoded: list[list[int]]) -> pa.RecordBatch:
    """Ids of several words as one row: all ids, and each word's number of them.

    Small numbers compress far better than the growing offsets of an array of lists.
    """
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
    return pa.RecordBatch.from_pydict({
        "ids": pa.array([ids], pa.list_(pa.int32())), "counts": pa.array([counts], pa.list_(pa.int32()))
    })


def _lists(flat: pa.RecordBatch | pa.Table) -> pa.ListArray:
    """The inverse of ``_flat``: one list of ids for each word."""
    ids, counts = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in flat.columns)
    offsets = np.concatenate([[0], np.cumsum(counts.flatten().to_numpy())]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), ids.flatten())


def _block_id(batch: pa.RecordBatch, seen: Counter[int]) -> int:
    """A block's id is a hash of its rows, so both passes over the input agree on it.

    Blocks of one task with the same rows are told apart by counting them in ``seen``.
    """
    digest = xxhash.xxh3_64()
    for row, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
        digest.update(f"{row}:{'' if text is None else len(text)}:")
        digest.update(text or "")
    rows = digest.intdigest()
    seen[rows] += 1
    digest.update(f"{seen[rows]}")
    return digest.intdigest() - 2**63


class _Numbers(dict):
    """Numbers words in first-seen order."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _numbered(texts: pa.Array) -> tuple[list[np.ndarray], _Numbers]:
    """Each text as the numbers of its words, and the numbers of the distinct words."""
    numbers = _Numbers()
    found = []
    for text in texts.to_pylist():
        words = split_words(text) if text else []
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    return found, numbers


def _dealt(words: Iterable[str], parts: int) -> list[list[str]]:
    """Distinct words dealt into ``parts`` by a hash of the word; sorted, so that they pack well."""
    dealt: list[list[str]] = [[] for _ in range(parts)]
    for word in words:
        dealt[zlib.crc32(word.encode()) % parts].append(word)
    return [sorted(group) for group in dealt]


def _payloads(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    blocks, parts, payloads = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int64()), pa.array(parts, pa.int32()), pa.array(payloads, pa.binary())],
        ["block", "part", "payload"],
    )


def encode_texts(
    docs: DataFrame, tokenizer_path: str, word_parts: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text: ``(doc_id, token_ids array<int>)``.

    ``tokenizer_path`` is a tokenizers JSON file with a byte-level pre-tokenizer.  No
    special token is added; special strings written in a text become the tokenizer's
    special ids.  Null and empty texts get an empty array, repeated rows repeated results,
    and an empty table an empty result.  ``word_parts`` only sets how finely words are
    dealt out.

    The input is read twice and must return the same rows in the same order, as a stored
    table does; if it does not, the job fails instead of returning wrong ids.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in slices(batches, max_bytes=BLOCK_BYTES):
            yield _payloads([(_block_id(batch, seen), _TEXTS, _pack(batch))])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in slices(batches, max_bytes=BLOCK_BYTES):
            _, numbers = _numbered(batch.column("text"))
            block = _block_id(batch, seen)
            yield _payloads([
                (block, part, _pack(pa.RecordBatch.from_pydict({"word": pa.array(group, pa.string())})))
                for part, group in enumerate(_dealt(numbers, word_parts))
                if group
            ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        current = None
        for batch in batches:
            for block, part, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != current:
                    current, ids = part, BoundedCache(lambda word: tokenizer.encode(word, add_special_tokens=False).ids)
                encoded = [ids[w] for w in _unpack(payload).column("word").to_pylist()]
                yield _payloads([(block, part, _pack(_flat(encoded)))])

    def join_by_position(block: pa.Table) -> pa.Table:
        part_numbers = block.column("part").to_pylist()
        # Tasks that read the same rows give the same block; its payloads are then equal, too.
        copies = part_numbers.count(_TEXTS)
        parts = dict(zip(part_numbers, block.column("payload"), strict=True))
        if _TEXTS not in parts:
            raise ValueError("the texts changed between two reads; encode a stored table")
        table = _unpack(parts.pop(_TEXTS).as_py())
        per_text, numbers = _numbered(table.column("text"))
        columns, order = [_lists(_flat([]))], []
        for part, group in enumerate(_dealt(numbers, word_parts)):
            if group:
                if part not in parts:
                    raise ValueError("the texts changed between two reads; encode a stored table")
                columns.append(_lists(_unpack(parts.pop(part).as_py())))
                order.extend(map(numbers.__getitem__, group))
        # The ids came back in the order of the dealt words; `place` finds them by word number.
        place = np.empty(len(order), np.int64)
        place[np.array(order, np.int64)] = np.arange(len(order))
        ids = pa.concat_arrays(columns)
        found = place[np.concatenate([np.zeros(0, np.int32), *per_text])]
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy()[found], dtype=np.int64)])
        offsets = ends[np.cumsum([0, *map(len, per_text)])].astype(np.int32)
        result = pa.table({
            "doc_id": table.column("doc_id"),
            "token_ids": pa.ListArray.from_arrays(pa.array(offsets), ids.take(pa.array(found)).flatten()),
        })
        return pa.concat_tables([result] * copies)

    encoded = rows.mapInArrow(words, _PAYLOAD).repartition("part").sortWithinPartitions("part").mapInArrow(encode, _PAYLOAD)
    return (
        rows.mapInArrow(texts, _PAYLOAD)
        .unionByName(encoded)
        .groupBy("block")
        .applyInArrow(join_by_position, "doc_id long, token_ids array<int>")
    )


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character.

    Printable Latin-1 characters stand for themselves; the other bytes follow in order from
    U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def piece_table(tokenizer_path: str) -> list[bytes | None]:
    """The bytes of each token id, by id; None where the vocabulary has a gap."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    to_byte = _byte_of_character()
    pieces = {i: bytes(to_byte[c] for c in piece) for piece, i in spec["model"]["vocab"].items() if set(piece) <= to_byte.keys()}
    pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [pieces.get(i) for i in range(max(pieces) + 1)]


def _as_text(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for, special tokens included.

    Bytes that are not valid UTF-8, as cut token sequences can give, become U+FFFD.  A null
    array gives null, an empty one the empty text; ids outside the vocabulary add nothing.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(piece_table(tokenizer_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array([p or b"" for p in pieces.value] + [b""], pa.binary())
        unknown = len(table) - 1
        def decoded(rows: pa.Array) -> pa.Array:
            ids = pc.fill_null(rows.flatten(), unknown).to_numpy()
            found = table.take(pa.array(np.where((ids >= 0) & (ids < unknown), ids, unknown)))
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())])
            texts = _as_text(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found), b""))
            return pc.if_else(rows.is_valid(), texts, pa.scalar(None, pa.string()))

        for rows in batches:
            parts = [decoded(rows.slice(i, DECODED_ROWS)) for i in range(0, len(rows), DECODED_ROWS)]
            yield pa.concat_arrays(parts or [pa.array([], pa.string())])

    return encoded.withColumn(to, decode(F.col(ids_col)))
