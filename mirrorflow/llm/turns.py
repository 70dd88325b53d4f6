"""Order and running values within conversations of any length.

A conversation is worked on in blocks of its turns, and a running value over the
blocks joins them up, so that one very long conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 10  # a block holds the turns whose numbers differ in their last ten bits only
NO_TURN = -(1 << 62)  # block of the rows without a turn, before all others
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def running(
    rows: DataFrame,
    order: list[str],
    block: Column,
    value: dict[str, Column],
    total: Callable[[Column], Column] = F.sum,
    joined: Callable[[Column, Column], Column] = lambda a, b: a + b,
) -> DataFrame:
    """`rows` with the running total of each named value within its conv_id, the row itself included.

    `block` must not fall as `order` rises. `total` is an aggregate that gives 0 at
    least, and `joined` combines two of its results.
    """
    rows = rows.withColumn("_block", block)
    within = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "_block").agg(*[total(v).alias(f"_{n}") for n, v in value.items()])
    before = blocks.select("conv_id", "_block", *[F.coalesce(total(F.col(f"_{n}")).over(earlier), F.lit(0)).alias(f"_{n}") for n in value])
    summed = rows.withColumns({n: total(v).over(within) for n, v in value.items()}).join(before, ["conv_id", "_block"])
    return summed.withColumns({n: joined(F.col(n), F.col(f"_{n}")) for n in value}).drop("_block", *[f"_{n}" for n in value])


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, pos): the turns of each conversation numbered from 1.

    They go by turn, null first, then by role and text. Null roles and texts become
    empty; rows without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    block = F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(NO_TURN))
    return running(rows, ["turn", "role", "text"], block, {"pos": F.lit(1).cast("long")})


def digest_groups(rows: DataFrame, key: list[str], order: list[str], text: str, separator: str) -> DataFrame:
    """`key` and `sha256` (lowercase hex) of each group's texts, joined by `separator` in the given order.

    A digest takes its input in sequence, so a group is read by one task; that task
    streams it and never holds it. `key` columns must be whole numbers, not null.
    """
    placed = rows.select(*key, *order, F.col(text).alias("_text")).repartition(*key).sortWithinPartitions(*key, *order)

    def run(batches):
        current, digest = None, None
        for batch in batches:
            keys, done = list(zip(*[batch[k].to_pylist() for k in key])), []
            start = 0
            while start < len(keys):
                end = start + 1
                while end < len(keys) and keys[end] == keys[start]:
                    end += 1
                piece = separator.join(batch["_text"].slice(start, end - start).to_pylist()).encode()
                if keys[start] == current:
                    digest.update(separator.encode() + piece)
                else:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = keys[start], hashlib.sha256(piece)
                start = end
            yield _digests(done)
        if digest:
            yield _digests([(*current, digest.hexdigest())])

    def _digests(done):
        columns = list(zip(*done)) or [[] for _ in range(len(key) + 1)]
        types = [*[pa.int64()] * len(key), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*key, "sha256"])

    return placed.withColumns({k: F.col(k).cast("long") for k in key}).mapInArrow(run, ", ".join(f"{k} long" for k in key) + ", sha256 string")
