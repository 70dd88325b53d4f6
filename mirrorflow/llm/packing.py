"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into full windows and a rest. Best-fit decreasing then places
the pieces, longest first, each into the open window with the least room that
still holds it; a segment tree over the remaining capacities finds that window.
Pieces are dealt into shards of a bounded number of tokens, packed side by side;
each shard leaves only its last few windows part-filled.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from mirrorflow.llm.memory import released
from mirrorflow.llm.tokens import word_tokenizer

SHARD_TOKENS = 32_000_000
OUTPUT_ROWS = 2_000


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of at most `window` tokens: the id, start, length, doc_tokens and ids.

    `ids` holds little-endian unsigned 32-bit token ids. A document's tokens end
    with `end_id`, so a null or empty text is one piece of one token. `start`
    counts the document's tokens before the piece. Other columns are ignored.
    """
    if not os.path.basename(tokenizer_path):
        raise ValueError("tokenizer_path must name a tokenizer file")

    def run(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for first, offsets, ids in tokenizer.encode(batch["text"], end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // window)
                row = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(sizes[row] - start, window)
                bounds = np.r_[offsets[:-1][row] + start, offsets[-1]].astype(np.int64) * 4
                cut = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row + first)), pa.array(start), pa.array(length), pa.array(sizes[row]), cut],
                    ["id", "start", "length", "doc_tokens", "ids"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, start long, length long, doc_tokens long, ids binary"
    return rows.mapInArrow(released(run), schema).withColumnRenamed("id", id_col)


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room >= need, or None."""
        count, node = self.count, need + self.leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            count[node] -= 1
            node >>= 1
        return self.windows[room].pop(), room


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """(window, offset) of each piece, given in descending order of length."""
    open_windows, placed, offsets, used = OpenWindows(window), [], [], 0
    for length in lengths:
        found = open_windows.take(length)
        if found is None:
            found, used = (used, window), used + 1
        at, room = found
        placed.append(at)
        offsets.append(window - room)
        if room > length:
            open_windows.put(at, room - length)
    return placed, offsets


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """`pieces` with sequence_id and offset: where each one stands among the packed sequences.

    Reads the column `length` (1 to window) and keeps all columns. The pieces of a sequence
    follow each other without gaps. `pieces` is scanned twice: pass a stored
    table, not a plan that tokenises.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = -(-total // SHARD_TOKENS) or 1
    names = pieces.columns
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def run(batches):
        held: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            shard = batch["_shard"].to_numpy()
            for s in np.unique(shard).tolist():
                held.setdefault(s, []).append(batch.filter(pa.array(shard == s)))
        for s in sorted(held):
            table = pa.Table.from_batches(held.pop(s)).drop_columns("_shard").combine_chunks()
            lengths = table["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            placed, offsets = best_fit(lengths[order].tolist(), window)
            sequences, offsets = np.array(placed, np.int64) + (s << 32), np.array(offsets, np.int64)
            for k in range(0, len(order), OUTPUT_ROWS):  # by parts, so that token ids are not held twice
                part = table.take(pa.array(order[k : k + OUTPUT_ROWS]))
                part = part.append_column("sequence_id", pa.array(sequences[k : k + OUTPUT_ROWS]))
                yield from part.append_column("offset", pa.array(offsets[k : k + OUTPUT_ROWS])).to_batches()

    shard = F.pmod(F.xxhash64("length", *[c for c in names if c in ("doc_id", "start")]), F.lit(shards)).cast("int")
    return pieces.withColumn("_shard", shard).repartitionById(int(shards), F.col("_shard")).mapInArrow(released(run), schema)
