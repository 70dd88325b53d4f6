"""Token ids of whole texts, encoding each distinct part of a word once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirrorflow.llm.words import text_slices

SLICE = 2_000_000
REMEMBERED = 500_000  # parts of words, about 150 bytes each
ENCODED_PARTS = 8_192  # the library's result for a part takes about a kilobyte
MARKS = "!\"#$%&()*+,-./:;=?@[]^_{}~"


def word_parts(words: pa.Array) -> pa.Array:
    """Two texts for each word, whose token ids in a row are the word's own.

    Letters and the marks after them are separate pre-tokens, so "word", "word," and
    "Word." share a part. Any other word is one part, followed by an empty one.
    Takes a large_string array without nulls.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    stems = pc.ascii_rtrim(words, MARKS)
    letters = np.asarray(pc.utf8_is_alpha(stems))
    bounds = np.repeat(offsets, 2)[:-1]
    bounds[1::2] = np.where(letters, offsets[:-1] + np.asarray(pc.binary_length(stems)), offsets[1:])
    parts = pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), words.buffers()[2])
    return pc.if_else(pa.array(np.repeat(letters, 2)), pc.ascii_lower(parts), parts)


class WordTokenizer:
    """A `tokenizers` file that ignores case and never joins text across white space.

    Each distinct part of a word is encoded once and remembered, up to REMEMBERED parts; a
    text's ids are its parts' ids in order, equal to encoding the whole text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, after taking in its new parts."""
        if len(self.places) > REMEMBERED:
            self._clear()
        parts = word_parts(words).dictionary_encode()
        texts = parts.dictionary.to_pylist()
        new = [t for t in texts if t not in self.places]
        self.places.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        coded = [self.ids]
        for k in range(0, len(new), ENCODED_PARTS):
            found = self.tokenizer.encode_batch_fast(new[k : k + ENCODED_PARTS], add_special_tokens=False)
            coded.append(pa.array([e.ids for e in found], self.ids.type))
        self.ids = pa.concat_arrays(coded)
        places = np.fromiter(map(self.places.__getitem__, texts), np.int64, len(texts))
        ids = self.ids.take(pa.array(places[np.asarray(parts.indices)]))
        return pa.LargeListArray.from_arrays(pa.array(np.asarray(ids.offsets)[::2]), ids.values)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, row offsets, ids) by slices of the column; every text, null ones too, ends with `end_id`."""
        for start, part in text_slices(texts, SLICE):
            words = pc.ascii_split_whitespace(part)
            rows = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
            coded = words.flatten().dictionary_encode()
            ids = self._encode_words(coded.dictionary)
            sequence = np.insert(np.asarray(coded.indices), rows[1:], np.full(len(part), len(ids), np.int32))
            ids = pa.concat_arrays([ids, pa.array([[end_id]], ids.type)]).take(pa.array(sequence))
            yield start, np.asarray(ids.offsets)[rows + np.arange(len(rows))], np.asarray(ids.values)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for `path`, whose remembered parts outlast a task."""
    return WordTokenizer(path)
