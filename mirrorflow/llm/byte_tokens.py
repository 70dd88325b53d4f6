"""Byte-level BPE ids of whole texts, encoding each distinct run of characters once.

A byte-level pre-tokenizer splits a text into letters, digits, marks and white
space, a single blank going with what follows it. Texts are cut at places where
such a split is certain, which leaves short units that repeat a lot; their ids in
order are the text's ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirrorflow.llm.words import text_slices

SLICE_BYTES = 12_000_000
REMEMBERED_BYTES = 48_000_000
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ASCII_WORD = np.array([c < 128 and chr(c).isalnum() for c in range(256)])
# "'" may open a contraction such as "'s", which takes letters with it
MARK = np.array([33 <= c < 127 and not chr(c).isalnum() and c != 39 for c in range(256)])
# white space beyond the six ASCII characters; texts with it are encoded whole
OTHER_WHITE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def cut_units(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(rows, units): the units of row i are units[rows[i]:rows[i + 1]]; joined, they are its text.

    Takes a large_string array without nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if size == 0:
        return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.large_string())
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    bounds = offsets - offsets[0]
    first = np.zeros(size + 1, bool)
    first[bounds] = True
    white = WHITE[data]
    before = np.r_[False, white[:-1]] & ~first[:-1]
    after = np.r_[white[1:], False] | first[1:]  # what follows is white space or the text's end
    cut = white & (~before | ~after)
    cut |= ~white & before & np.r_[False, data[:-1] != 32]
    accented = np.r_[False, False, (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)][:size]
    cut |= MARK[data] & (np.r_[False, ASCII_WORD[data[:-1]]] | accented)
    cut |= first[:-1]
    starts = np.flatnonzero(cut)
    units = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.r_[starts, size].astype(np.int64)), pa.py_buffer(data)
    )
    return np.searchsorted(starts, bounds), units


class ByteTokenizer:
    """Encodes texts with a byte-level `tokenizers` file, remembering units up to REMEMBERED_BYTES."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._clear()

    def _clear(self) -> None:
        self.units = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([e.ids for e in found], self.ids.type)

    def _places(self, units: pa.Array) -> np.ndarray:
        """Where each distinct unit stands in `units` and `ids`, after taking in the new ones."""
        if self.units.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._clear()
        places = np.array(pc.fill_null(pc.index_in(units, self.units), -1))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.units) + np.arange(len(new))
            fresh = units.take(pa.array(new))
            self.ids = pa.concat_arrays([self.ids, self._encode(fresh)])
            self.units = pa.concat_arrays([self.units, fresh])
        return places

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, row offsets, ids) by slices of the column; every text, null ones too, ends with `end_id`."""
        for start, part in text_slices(texts, SLICE_BYTES):
            whole = np.asarray(pc.match_substring_regex(part, OTHER_WHITE))
            rows, units = cut_units(pc.if_else(pa.array(whole), "", part) if whole.any() else part)
            coded = units.dictionary_encode()
            places = self._places(coded.dictionary)
            extra = self._encode(part.filter(pa.array(whole))) if whole.any() else self.ids.slice(0, 0)
            table = pa.concat_arrays([self.ids, extra, pa.array([[end_id]], self.ids.type)])
            # a row is its units or, if encoded whole, one entry of its own, and then the end
            own = np.c_[len(self.ids) + np.cumsum(whole) - 1, np.full(len(part), len(table) - 1)].ravel()
            there = np.c_[whole, np.ones(len(part), bool)].ravel()
            sequence = np.insert(places[np.asarray(coded.indices)], np.c_[rows[:-1], rows[1:]].ravel()[there], own[there])
            ends = rows + np.r_[0, np.cumsum(1 + whole)]
            ids = table.take(pa.array(sequence))
            yield start, np.asarray(ids.offsets)[ends], np.asarray(ids.values)


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The worker's tokenizer for `path`, whose remembered units outlast a task."""
    return ByteTokenizer(path)
