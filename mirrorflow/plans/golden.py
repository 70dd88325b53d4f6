"""Golden-record queries: full build, per-order views, summaries and maintenance.

``golden_refresh_upsert`` and ``golden_refresh_replace`` compute the table the
15-second refresh flow leaves behind after the whole feed, set-based (see
``mirrorflow.operators.refresh``). Maintenance queries that the flow writes
(``golden_upsert_merge``) write their table under the shared work folder and
return it read back, which also cuts the lineage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.functions.decode import accepted_changes, snapshot_order
from mirrorflow.operators.golden import GOLDEN_COLUMNS, GOLDEN_INPUTS, GOLDEN_KEY, golden_rows
from mirrorflow.operators.mirror import upsert
from mirrorflow.operators.refresh import (
    OrderStates,
    golden_by_period,
    golden_changes,
    golden_history,
    merge_by_key,
    order_states,
    replace_orders,
    window_start,
    windowed_upsert,
)
from mirrorflow.operators.refresh_log import refresh_sizes
from mirrorflow.plans.activity import accepted_deliveries, changed_orders_per_window
from mirrorflow.plans.context import FeedContext
from mirrorflow.session import at_once, write_and_read
from mirrorflow.specs import PURCHASING

LONG_RUNNING_ORDER = "4700000010"  # the transfer order golden_for_order follows
REFRESH_SECONDS = 15  # the golden refresh interval
REFRESH_INTERVAL = ("2026-03-02 00:00:00", "2026-03-02 06:00:00")  # refresh_changed_orders span


def golden_record_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the golden table from the current mirrors and the two text lookups."""
    return write_and_read(FeedContext(spark, data_dir, materialize=True).golden(), "golden")


def golden_for_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden rows of the long-running transfer order only.

    Only this order's images and snapshot rows are decoded, written and joined.
    """
    return FeedContext(spark, data_dir, materialize=True, order=LONG_RUNNING_ORDER).golden()


def golden_by_ship_plant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows, orders, scheduled quantity and amount per supplying plant and day."""
    g = FeedContext(spark, data_dir, materialize=True).golden()
    return g.groupBy("SHIP_PLANT", "PO_LINE_SCHED_DELV_DATE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PO_DOC").alias("orders"),
        F.sum("PO_LINE_SCHED_QTY").cast("decimal(23,3)").alias("sched_qty"),
        F.sum("STO_LINE_SCHED_LINE_NET_PRICE_AMT").cast("decimal(20,0)").alias("amount"),
    )


def deliveries_per_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and schedule lines behind each golden order item (its row fan-out)."""
    g = FeedContext(spark, data_dir, materialize=True).golden()
    return g.groupBy("PO_DOC", "PO_DOC_ITEM_NUM").agg(
        F.count_distinct("DELV_DOC").alias("deliveries"),
        F.count_distinct("PO_LINE_SCHED_LINE_ITEM").alias("schedule_lines"),
        F.count(F.lit(1)).alias("rows"),
    )


def refresh_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose golden rows carry a zero item quantity (no line amount)."""
    g = FeedContext(spark, data_dir, materialize=True).golden()
    return (
        g.where(F.col("PO_LINE_QTY") == 0)
        .groupBy("PO_DOC")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("PO_DOC", F.lit("zero_quantity").alias("reason"), "rows")
    )


def golden_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot-only golden table with the whole feed's golden rows merged over it."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    return write_and_read(merge_by_key(ctx.snapshot_golden(), write_and_read(ctx.golden(), "golden")), "golden_merged")


def refresh_changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows of the orders changed in one arrival interval, as of its end."""
    start, end = REFRESH_INTERVAL
    ctx = FeedContext(spark, data_dir, before=end, materialize=True)
    acc = accepted_deliveries(ctx).where(F.col("kafka_ts") >= F.lit(start).cast("timestamp_ntz"))
    return ctx.golden(orders=write_and_read(acc.select("EBELN").distinct(), "changed_orders"))


def _batch_inputs(ctx: FeedContext) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Snapshot mirrors (rank 0) and accepted typed changes with arrival time, per tag.

    The changes are stored, so that each value is converted once for all that reads them.
    """
    base = {tag: ctx.snapshot(tag).withColumn("_ord", snapshot_order()) for tag in PURCHASING}
    typed = {tag: accepted_changes(ctx.parsed, spec, "kafka_ts") for tag, spec in PURCHASING.items()}
    stored = at_once(ctx.spark, *[partial(write_and_read, rows, f"changes_{tag}") for tag, rows in typed.items()])
    return base, dict(zip(typed, stored))


def golden_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden table after upsert refreshes of every 15-second arrival window.

    The mirrors are written first, then the golden table.
    """
    ctx = FeedContext(spark, data_dir, materialize=True)
    for tag in PURCHASING:
        ctx.stored_mirror(tag)
    return write_and_read(_upserted(ctx, *_batch_inputs(ctx)), "golden")


def _upserted(ctx: FeedContext, base: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    out = windowed_upsert(
        ctx.snapshot_golden(), base, changes, ctx.confirm_texts, ctx.ship_texts, REFRESH_SECONDS
    )
    return out.select(*GOLDEN_COLUMNS)


def golden_refresh_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden table after replace refreshes: every changed order rebuilt whole.

    A replace refresh of an order drops all its rows and writes its rows at the
    window's end, so only each order's last refresh matters; one refresh of all
    changed orders against the final mirrors leaves the same table. The mirrors
    and the orders refreshed in each window are written before the golden table.
    """
    ctx = FeedContext(spark, data_dir, materialize=True)
    mirrors = {tag: ctx.stored_mirror(tag) for tag in PURCHASING}
    refreshed = write_and_read(changed_orders_per_window(accepted_deliveries(ctx)), "refreshed_orders")
    changed = write_and_read(refreshed.select("EBELN").distinct(), "changed_orders")
    golden = replace_orders(ctx.snapshot_golden(), ctx.golden_over(mirrors, changed), changed)
    return write_and_read(golden.select(*GOLDEN_COLUMNS), "golden")


def stale_golden_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert-maintained golden rows that a full rebuild no longer produces as they are."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    base, changes = _batch_inputs(ctx)
    upserted = _upserted(ctx, base, changes)
    rebuild = ctx.golden_over({tag: upsert(base[tag], changes[tag], spec, GOLDEN_INPUTS[tag]) for tag, spec in PURCHASING.items()})
    rb = rebuild.select(*GOLDEN_KEY, F.struct(*GOLDEN_COLUMNS).alias("_rb"))
    up = upserted.select(*GOLDEN_KEY, F.struct(*GOLDEN_COLUMNS).alias("_up"))
    matched = up.join(rb, GOLDEN_KEY, "left").groupBy(*GOLDEN_KEY).agg(
        F.max(F.col("_rb").isNotNull().cast("int")).alias("_has_key"),
        F.max(F.col("_up").eqNullSafe(F.col("_rb")).cast("int")).alias("_same"),
    )
    status = F.when(F.col("_has_key") == 0, F.lit("gone")).when(F.col("_same") == 0, F.lit("changed"))
    return matched.select(*GOLDEN_KEY, status.alias("status")).where(F.col("status").isNotNull())


def _states(ctx: FeedContext) -> OrderStates:
    """The states of every order that the feed changes."""
    return order_states(*_batch_inputs(ctx), REFRESH_SECONDS)


def refresh_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-second window: accepted deliveries, changed orders and golden rows produced."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    produced = refresh_sizes(_states(ctx), ctx.confirm_texts, ctx.ship_texts).groupBy("win").agg(F.sum("golden_rows").alias("golden_rows"))
    acc = accepted_deliveries(ctx).withColumn("win", window_start(F.col("kafka_ts"), REFRESH_SECONDS))
    per_window = acc.groupBy("win").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("EBELN").alias("changed_orders")
    )
    return per_window.join(produced, "win", "left").select(
        F.col("win").alias("window_start"),
        "deliveries",
        "changed_orders",
        F.coalesce("golden_rows", F.lit(0)).cast("bigint").alias("golden_rows"),
    )


def golden_refresh_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden table as upsert refreshes every 15 seconds had left it at the end of each day.

    ``batches`` counts the windows with deliveries so far. The mirrors are written
    first; one pass over the feed then gives every day's table.
    """
    ctx = FeedContext(spark, data_dir, materialize=True)
    for tag in PURCHASING:
        ctx.stored_mirror(tag)
    day = F.to_date("win")
    history = golden_history(_states(ctx), ctx.confirm_texts, ctx.ship_texts, day)
    windows = ctx.decoded.select(window_start(F.col("kafka_ts"), REFRESH_SECONDS).alias("win")).distinct()
    per_day = windows.groupBy(day.alias("day")).count().orderBy("day").collect()  # one row per day
    days = spark.createDataFrame(
        [(r.day, sum(p["count"] for p in per_day[: k + 1])) for k, r in enumerate(per_day)], "day date, batches bigint"
    )
    tables = golden_by_period(ctx.snapshot_golden(), history, [r.day for r in per_day])
    return write_and_read(tables.withColumnRenamed("period", "day").join(days, "day").select("day", "batches", *GOLDEN_COLUMNS), "golden_by_day")


def publish_golden_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's rows added to and removed from the golden record, written in a folder per day."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    changes = golden_changes(_states(ctx), ctx.confirm_texts, ctx.ship_texts, F.to_date("win"))
    published = write_and_read(changes.withColumnRenamed("period", "day"), "golden_changes", "day")
    return published.select(F.col("day").cast("date").alias("day"), "op", *GOLDEN_COLUMNS)
