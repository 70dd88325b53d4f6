"""Compact token files: a corpus as token ids, in ascending order of document id.

A file is a row of blocks, each readable on its own:

* header: documents, distinct ids, ids and data bytes, four little-endian 64-bit counts;
* the document ids (signed 64-bit) and each document's number of token ids (64-bit);
* the block's distinct token ids (32-bit), most frequent first;
* control bytes: two bits per id say how many data bytes its rank takes, 1 to 4;
* data bytes: the ranks, little-endian, without their leading zero bytes.

Frequent ids have small ranks, so most take one or two bytes. The control bytes
stand apart from the data, so a block is decoded by table lookups over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorflow.llm.byte_tokens import byte_tokenizer
from mirrorflow.llm.token_counts import storage

NO_ID = np.iinfo(np.int64).min  # stands for a null document id
OUTPUT_IDS = 4_000_000
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS) & 3  # of the four ids of a control byte, less 1
_KEPT = np.arange(4) <= np.arange(4)[:, None]  # which of a rank's four bytes are stored, by width


def encode_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of the file format from documents' ids, their numbers of token ids, and all token ids in order."""
    times = np.bincount(ids)
    ranked = np.argsort(-times, kind="stable")[: np.count_nonzero(times)]
    ranks = np.zeros(len(times), "<u4")
    ranks[ranked] = np.arange(len(ranked))
    coded = ranks[ids]
    width = (coded > 0xFF).astype(np.uint8) + (coded > 0xFFFF) + (coded > 0xFFFFFF)
    data = coded.view(np.uint8).reshape(-1, 4)[_KEPT[width]]
    fours = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    fours.reshape(-1)[: len(ids)] = width
    control = np.bitwise_or.reduce(fours << _SHIFTS, axis=1)
    head = np.array([len(doc_ids), len(ranked), len(ids), len(data)], "<i8")
    parts = head, doc_ids.astype("<i8"), counts.astype("<i8"), ranked.astype("<u4"), control, data
    return b"".join(p.tobytes() for p in parts)


def read_blocks(file: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, numbers of token ids, token ids) of each block of an open file."""
    while head := file.read(32):
        docs, distinct, n, size = np.frombuffer(head, "<i8").tolist()
        doc_ids, counts = np.frombuffer(file.read(16 * docs), "<i8").reshape(2, docs)
        ranked = np.frombuffer(file.read(4 * distinct), "<u4")
        width = _WIDTHS[np.frombuffer(file.read(-(-n // 4)), np.uint8)].reshape(-1)[:n]
        ranks = np.zeros((n, 4), np.uint8)
        ranks[_KEPT[width]] = np.frombuffer(file.read(size), np.uint8)
        yield doc_ids, counts, ranked[ranks.view("<u4").reshape(-1)]


def count_ids(file: pa.NativeFile) -> int:
    """The token ids of an open file, from its block headers alone."""
    total = 0
    while head := file.read(32):
        docs, distinct, n, size = np.frombuffer(head, "<i8").tolist()
        file.seek(file.tell() + 16 * docs + 4 * distinct + -(-n // 4) + size)
        total += n
    return total


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all texts under `folder`, which all executors must reach.

    Every document's ids end with `end_id`; a null or empty text has that one only.
    Documents of equal id follow each other by text; a null id comes first and
    stays null. Files are named in the order of the ids they hold. A task that runs
    again replaces its file.
    """

    def run(batches):
        from pyspark import TaskContext

        tokenizer, task = byte_tokenizer(tokenizer_path), TaskContext.get()
        system, path = storage(folder)
        part, rows = f"{path}/_{task.taskAttemptId()}", 0
        with system.open_output_stream(part) as file:
            for batch in batches:
                keys = batch["id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
                for first, offsets, ids in tokenizer.encode(batch["text"], end_id):
                    counts = np.diff(offsets)
                    file.write(encode_block(keys[first : first + len(counts)], counts, ids[offsets[0] : offsets[-1]]))
                    rows += len(counts)
        system.move(part, f"{path}/{task.partitionId():08d}.tokens")
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    system, path = storage(folder)
    system.create_dir(path)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    placed = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    placed.mapInArrow(run, "rows long").agg(F.sum("rows")).collect()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids (unsigned 32-bit, little-endian).

    `start` counts the ids of all documents before it, over all files in order.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path")

    def sizes(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = storage(path)
                with system.open_input_file(place) as file:
                    yield pa.RecordBatch.from_pydict({"path": [path], "n": [count_ids(file)]})

    def documents(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, place = storage(path)
                with system.open_input_file(place) as file:
                    for doc_ids, counts, ids in read_blocks(file):
                        ends = np.cumsum(counts)
                        yield from _rows(doc_ids, counts, start + ends - counts, ends, ids)
                        start += len(ids)

    # one row per file, so this window stays small
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.mapInArrow(sizes, "path string, n long").select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # a given number of partitions keeps Spark from merging them, as file names are small but files are not
    return placed.repartition(max(1, files.count()), "path").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def _rows(doc_ids, counts, starts, ends, ids) -> Iterator[pa.RecordBatch]:
    """The documents of a block, in batches of about OUTPUT_IDS ids."""
    first = 0
    while first < len(doc_ids):
        done = ends[first] - counts[first]
        last = max(first + 1, int(np.searchsorted(ends, done + OUTPUT_IDS, "right")))
        bounds = np.r_[done, ends[first:last]] - done
        data = np.ascontiguousarray(ids[done : ends[last - 1]], "<u4")
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), last - first, [None, pa.py_buffer(bounds.astype(np.int64) * 4), pa.py_buffer(data)]
        )
        keys = pa.array(doc_ids[first:last], mask=doc_ids[first:last] == NO_ID)
        columns = [keys, pa.array(starts[first:last]), pa.array(counts[first:last]), column.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
        first = last
