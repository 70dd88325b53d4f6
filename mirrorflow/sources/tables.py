"""Readers for the landed topic, the stored mirror snapshots and the lookups.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads declare nothing but the columns they need; Catalyst prunes the rest and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorflow.specs import (
    CONFIRM_TEXTS,
    FEED_SCHEMA,
    FEED_TABLE,
    PURCHASING,
    SHIP_TEXTS,
    SNAPSHOT_TABLES,
    TableSpec,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic with its declared columns, copies included."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, FEED_TABLE))


def read_snapshot(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """The stored mirror of one table as it stood when the feed began."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, SNAPSHOT_TABLES[spec.tag]))


def read_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {tag: read_snapshot(spark, data_dir, spec) for tag, spec in PURCHASING.items()}


def read_confirm_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmation-key texts: MANDT, SPRAS, BSTAE, BSBEZ."""
    schema = "MANDT STRING, SPRAS STRING, BSTAE STRING, BSBEZ STRING"
    return spark.read.schema(schema).parquet(table_path(data_dir, CONFIRM_TEXTS))


def read_ship_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping-instruction texts: MANDT, SPRAS, EVERS, EVTXT."""
    schema = "MANDT STRING, SPRAS STRING, EVERS STRING, EVTXT STRING"
    return spark.read.schema(schema).parquet(table_path(data_dir, SHIP_TEXTS))
