"""Token counts of the documents in flat token files.

Such files hold token ids of a fixed width and nothing else: a document ends
where the end-of-document id stands. Files are cut into blocks that are scanned
side by side; a document may cross any number of blocks. Each block reports the
tokens before its first separator and after its last one, and a running sum over
a file's blocks joins them up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4_000_000


def storage(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a Spark path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (pa.fs.LocalFileSystem(), uri) if uri.startswith("/") else pa.fs.FileSystem.from_uri(uri)


def count_document_tokens(
    spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document: file, document, start, tokens and closed.

    `document` numbers a file's documents from 0, `start` is the number of ids
    before it in the file and `tokens` its length without the separator. Two
    separators in a row enclose a document of 0 tokens. Ids after a file's last
    separator are a document with closed = false. Empty files have no rows; bytes
    too few for a last id are ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    ids = F.floor(F.col("length") / width)
    blocks = (
        files.select("path", ids.alias("ids"))
        .where("ids > 0")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("ids") - 1) / block_tokens))))
        .select("path", "block", F.least(F.lit(block_tokens), F.col("ids") - F.col("block") * block_tokens).alias("size"))
        .repartition("path", "block")
    )

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = storage(row["path"])
                with system.open_input_file(path) as file:
                    data = file.read_at(row["size"] * width, row["block"] * block_tokens * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype) == end_id)
                lengths = np.diff(np.r_[-1, ends]) - 1
                rest = row["size"] - (int(ends[-1]) + 1 if len(ends) else 0)
                yield pa.RecordBatch.from_pylist([row | {"lengths": lengths.tolist(), "rest": rest}], _BLOCK)

    scanned = blocks.mapInArrow(scan, "path string, block long, size long, lengths array<long>, rest long")
    in_file = Window.partitionBy("path").orderBy("block")
    closes = (F.size("lengths") > 0).cast("long")
    stitched = (
        scanned.withColumn("closed_blocks", F.sum(closes).over(in_file))
        .withColumn("open", F.sum("rest").over(Window.partitionBy("path", "closed_blocks").orderBy("block")))
        .withColumn("carried", F.coalesce(F.lag("open").over(in_file), F.lit(0)))
        .withColumn("before", F.sum(F.size("lengths")).over(in_file) - F.size("lengths"))
        .withColumn("last", F.lead("block").over(in_file).isNull() & (F.col("open") > 0))
    )
    first = F.transform("lengths", lambda n, k: n + F.when(k == 0, F.col("carried")).otherwise(0))
    whole = F.transform(first, lambda n: F.struct(n.alias("tokens"), F.lit(True).alias("closed")))
    tail = F.array(F.struct(F.col("open").alias("tokens"), F.lit(False).alias("closed")))
    base = F.col("block") * block_tokens - F.col("carried")
    documents = stitched.select(
        "path", "before", base.alias("base"), F.posexplode(F.when(F.col("last"), F.concat(whole, tail)).otherwise(whole))
    )
    earlier = Window.partitionBy("path", "before", "base").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return documents.select(
        F.col("path").alias("file"),
        (F.col("before") + F.col("pos")).alias("document"),
        (F.col("base") + F.coalesce(F.sum(F.col("col.tokens") + 1).over(earlier), F.lit(0))).alias("start"),
        "col.tokens",
        "col.closed",
    )


_BLOCK = pa.schema(
    [("path", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("lengths", pa.list_(pa.int64())), ("rest", pa.int64())]
)
