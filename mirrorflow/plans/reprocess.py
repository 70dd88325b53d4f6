"""Second reading of rejected deliveries: repair them, then bring mirrors and golden table up to date."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.functions.decode import DELIVERY_ID, accepted_changes, key_string, snapshot_order
from mirrorflow.functions.repair import read_again
from mirrorflow.operators.mirror import upsert
from mirrorflow.operators.refresh import replace_orders
from mirrorflow.operators.stored_mirror import StoredMirror
from mirrorflow.plans.context import FeedContext
from mirrorflow.plans.feed import write_dead_letters
from mirrorflow.session import new_work_dir, write_and_read
from mirrorflow.specs import PURCHASING, TableSpec


@dataclass
class Reprocessed:
    """What a second reading leaves behind: a report and the tables it wrote."""

    report: DataFrame
    mirrors: dict[str, StoredMirror]
    golden: DataFrame
    dead_letters: DataFrame


def _repaired_changes(again: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of the repaired deliveries of one table; a tag from the message key enters the row."""
    changes = accepted_changes(again, spec, *DELIVERY_ID)
    return changes.withColumn("Table", F.lit(spec.tag)) if "Table" in spec.names else changes


def apply_repaired(ctx: FeedContext, again: DataFrame, mirrors: dict[str, StoredMirror], golden: DataFrame) -> Reprocessed:
    """Upsert repaired deliveries into the mirrors and refresh the golden rows of their orders.

    `again`: a stored table of `read_again`, one row a delivery. The mirrors keep the last
    version in change order, so later ones are not overwritten and a second call changes
    nothing. Only the partitions of the repaired orders are rewritten.
    """
    changes = {tag: _repaired_changes(again, spec) for tag, spec in PURCHASING.items()}
    for tag, mirror in mirrors.items():
        mirror.apply(changes[tag])
    current = {tag: mirror.rows() for tag, mirror in mirrors.items()}
    orders = reduce(DataFrame.union, [c.select("EBELN") for c in changes.values()]).distinct()
    orders = write_and_read(orders, "repaired_orders")
    refreshed = write_and_read(ctx.golden_over(current, orders), "golden_refreshed")
    golden = write_and_read(replace_orders(golden, refreshed, orders), "golden")

    def outcomes(tag: str, spec: TableSpec) -> DataFrame:
        stored = current[tag].select(*spec.key, F.col("_ord").alias("_current"))
        outcome = F.when(F.col("_ord") == F.col("_current"), "current").otherwise("superseded")
        return changes[tag].join(stored, list(spec.key)).select(
            *DELIVERY_ID, F.lit(tag).alias("tag"), key_string(spec).alias("row_key"), outcome.alias("outcome")
        )

    applied = reduce(DataFrame.union, [outcomes(tag, spec) for tag, spec in PURCHASING.items()])
    report = again.select(*DELIVERY_ID, F.col("first_reason").alias("reason")).join(applied, DELIVERY_ID, "left")
    report = report.withColumn("outcome", F.coalesce("outcome", F.lit("rejected")))
    letters = write_dead_letters(again)
    return Reprocessed(write_and_read(report, "reprocessed"), mirrors, golden, letters)


def reprocess(ctx: FeedContext) -> Reprocessed:
    """Store mirrors and golden table as the feed left them, then read its rejects again."""
    kept = ["kafka_ts", "msg_key", "value", "parsed", "tag", "data", "change_sequence", "reason", "field", "status"]
    payload = F.when(F.col("status") != "accepted", F.col("value"))
    classified = ctx.decoded.select(*DELIVERY_ID, "route", *kept).withColumn("value", payload)
    deliveries = write_and_read(classified, "classified", "route")
    mirrors = {}
    for tag, spec in PURCHASING.items():
        stored = ctx.snapshot(tag).withColumn("_ord", snapshot_order())
        rows = upsert(stored, accepted_changes(deliveries, spec), spec)
        mirrors[tag] = StoredMirror(ctx.spark, new_work_dir(ctx.spark, f"mirror_{tag}"), spec).create(rows)
    golden = write_and_read(ctx.golden_over({tag: m.rows() for tag, m in mirrors.items()}), "golden")
    rejected = deliveries.where("status != 'accepted'").dropDuplicates(DELIVERY_ID)
    again = write_and_read(read_again(rejected, PURCHASING), "read_again")
    return apply_repaired(ctx, again, mirrors, golden)


def reprocess_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery rejected at first, and what became of it after repairing tags, dates and numbers."""
    return reprocess(FeedContext(spark, data_dir)).report
