"""Word-shingle sets of texts, hashed to 64 bits with array operations.

Words are maximal runs of bytes other than space and U+0009 to U+000D, with A-Z lowered.  A
text's set holds its distinct runs of five words; a shorter text has its whole word sequence
as one member, and a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

WORDS = 5
# Texts are hashed together in stretches of about this many bytes, each of which takes about 50 bytes
# of memory.
STRETCH = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
# One random 64-bit value for each byte value.
_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b]), seed=5) for b in range(256)], np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, computed once per process and size."""
    key = f"{base}:{size}"
    if key not in _powers:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in a stretch of bytes.

    A running sum of byte values times powers of an odd number gives any word's polynomial
    hash as a difference; the inverse power moves it back to position 0.
    """
    size = max(STRETCH, 1 << int(len(raw)).bit_length())
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _power_table(_ODD, size)[: len(raw)], out=sums[1:])
    return starts, _mixed((sums[ends] - sums[starts]) * _power_table(pow(_ODD, -1, 2**64), size)[starts])


def _set_of(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of one text's word hashes."""
    if not len(words):
        return np.zeros(0, np.uint64)
    width = min(WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mixed(out * np.uint64(_ODD) + words[i : i + len(out)])
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The shingle set of each text, as sorted unsigned 64-bit hashes."""
    folded = [(t or "").encode().lower() for t in texts]
    start = 0
    while start < len(folded):
        end, size = start, 0
        while end < len(folded) and (end == start or size + len(folded[end]) < STRETCH):
            size += len(folded[end]) + 1
            end += 1
        starts, hashes = _word_hashes(np.frombuffer(b" ".join(folded[start:end]), np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in folded[start:end]]))
        for a, b in zip(bounds, bounds[1:]):
            yield _set_of(hashes[a:b])
        start = end
