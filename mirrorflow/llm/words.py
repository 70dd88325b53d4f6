"""Vectorised word hashing over Arrow text batches.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z. Words are hashed to 64 bits with a
polynomial over a fixed random byte table, for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_RNG = np.random.Generator(np.random.PCG64(20240611))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into row ranges of about `limit` bytes; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, breaks_at: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(rows, hashes): words of row i are hashes[rows[i]:rows[i + 1]].

    Words end at the bytes that `breaks_at` (256 flags) marks.
    Takes a large_string array without nulls, as text_slices gives it.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if size == 0:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    offsets = offsets - offsets[0]
    word = ~breaks_at[data]
    breaks = np.zeros(size + 1, bool)
    breaks[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | breaks[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | breaks[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, size), out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts]
    return np.searchsorted(starts, offsets), mix(hashes + (stops - starts).astype(np.uint64))


def runs(hashes: np.ndarray, width: int, gap: int = 0) -> np.ndarray:
    """Hash of each run of `width` words, `gap` words apart, at its first position."""
    step = gap + 1
    n = len(hashes) - (width - 1) * step
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width * 1000 + gap, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k * step : k * step + n]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each row's distinct word shingles as sorted 64-bit hashes.

    A text of fewer than `width` words has one shingle, its whole word
    sequence; a text without words (or null) has none.
    """
    for _, part in text_slices(texts):
        rows, words = word_hashes(part)
        full = runs(words, width)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                found = np.sort(full[a : b - width + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            elif b > a:
                yield runs(words[a:b], b - a)
            else:
                yield words[:0]
