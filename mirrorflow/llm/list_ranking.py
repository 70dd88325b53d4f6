"""Sums along a linked list that is spread over a cluster.

One in STEP elements, picked by a hash, is a post. Every element jumps forward,
doubling its reach each round, until it stands at a post or at the end. The posts
alone then form a list STEP times shorter, which is summed the same way; a list of
at most SHORT elements is walked in one task. Rounds grow with the logarithm of the
length, and no task ever sees more than its share of a longer list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorflow.session import write_and_read

STEP = 64
SHORT = 10_000


def sums_to_end(links: DataFrame, values: list[str], step: int = STEP, short: int = SHORT) -> DataFrame:
    """(id, *values): for each element the sums of `values` from it to the end of its list.

    `links` holds `id`, `next` (null at the end) and whole-number `values`. Ids are
    unique and each is the `next` of one element at most; a circle never ends and
    is an error. `links` is scanned more than once: pass a stored table.
    """
    return _sums(links.select("id", "next", *values), values, step, short, 0)


def _sums(links: DataFrame, values: list[str], step: int, short: int, level: int) -> DataFrame:
    n = links.count()
    if n <= short:
        return _walk(links, values)

    def post(column: str) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(level)), F.lit(step)) == 0

    reach = links
    for _ in range(2 * n.bit_length()):
        moving = F.col("next").isNotNull() & ~post("next")
        ahead = reach.select(F.col("id").alias("next"), F.col("next").alias("_next"), *[F.col(v).alias(f"_{v}") for v in values])
        jumped = reach.where(moving).join(ahead, "next").select("id", F.col("_next").alias("next"), *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        reach = write_and_read(reach.where(~moving).unionByName(jumped), "list_ranking")
        if reach.where(moving).isEmpty():
            break
    else:
        raise ValueError("the links form a circle")
    posts = write_and_read(_sums(reach.where(post("id")), values, step, short, level + 1), "list_ranking")
    rest = posts.select(F.col("id").alias("next"), *[F.col(v).alias(f"_{v}") for v in values])
    return reach.join(rest, "next", "left").select("id", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])


def _walk(links: DataFrame, values: list[str]) -> DataFrame:
    """The sums of a short list, or of several, in one task."""

    def run(batches):
        table = pa.Table.from_batches(batches)
        ids, following = table["id"].to_pylist(), table["next"].to_pylist()
        place = {i: k for k, i in enumerate(ids)}
        weights = np.array([table[v].to_pylist() for v in values], np.int64).reshape(len(values), len(ids))
        ends = [k for k, n in enumerate(following) if n is None]
        before = {n: k for k, n in enumerate(following)}
        seen = 0
        for k in ends:
            total = np.zeros(len(values), np.int64)
            while k is not None:
                total = total + weights[:, k]
                weights[:, k] = total
                k, seen = before.get(ids[k]), seen + 1
        if seen < len(place):
            raise ValueError("the links form a circle or end at an unknown element")
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, weights)], ["id", *values])

    gathered = links.select(*[F.col(c).cast("long") for c in ("id", "next", *values)]).repartition(1)
    return gathered.mapInArrow(_skip_empty(run), ", ".join(f"{c} long" for c in ("id", *values)))


def _skip_empty(run):
    """Call `run` only where there are batches."""

    def guarded(batches):
        held = list(batches)
        if held:
            yield from run(held)

    return guarded
