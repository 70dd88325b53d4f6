"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """All rows if there are at most `limit`, else about `limit` of them, picked by a hash of `key`.

    The same keys are picked on every run, whatever the partitioning.
    """
    n = rows.count()
    if n <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(5)), F.lit(_STEPS)) < int(limit / n * _STEPS))
