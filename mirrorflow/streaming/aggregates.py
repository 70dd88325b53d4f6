"""Streaming aggregates over the topic: change rates and dead-letter alerts.

Each is a windowed aggregation with a watermark in append mode, so a window
is emitted once, when the watermark passes its end, and its state is dropped.
When the input has ended, ``end_marker`` closes the windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorflow.functions.decode import DELIVERY_ID, decode
from mirrorflow.functions.values import image_field, typed_value
from mirrorflow.specs import PURCHASING

WATERMARK = "10 minutes"  # how late arrivals may be before their window closes


def _windowed(df: DataFrame, time_col: str, size: str, *keys: str, **aggs) -> DataFrame:
    out = df.groupBy(F.window(time_col, size).alias("w"), *keys).agg(*[a.alias(n) for n, a in aggs.items()])
    return _bounds(out, *keys, *aggs)


def _bounds(windows: DataFrame, *columns: str) -> DataFrame:
    return windows.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        *columns,
    )


def _deliveries(stream: DataFrame) -> DataFrame:
    """Decoded deliveries with arrival event time, copies dropped within the watermark."""
    timed = stream.withColumn("_event_time", F.col("kafka_ts").cast("timestamp")).withWatermark("_event_time", WATERMARK)
    return decode(timed.dropDuplicatesWithinWatermark(DELIVERY_ID), PURCHASING)


def changes_per_minute(stream: DataFrame) -> DataFrame:
    """Accepted deliveries and distinct orders per 1-minute arrival window and table."""
    acc = _deliveries(stream).where(F.col("status") == "accepted")
    # Per order first: state is one small row per order, and none holds a list of orders.
    per_order = acc.groupBy(
        F.window("_event_time", "1 minute").alias("w"), "tag", image_field(F.col("data"), "EBELN").alias("EBELN")
    ).agg(F.count(F.lit(1)).alias("n"))
    per_minute = per_order.groupBy("w", "tag").agg(F.sum("n").alias("deliveries"), F.count("EBELN").alias("orders"))
    return _bounds(per_minute, "tag", "deliveries", "orders")


def dead_letter_counts(stream: DataFrame) -> DataFrame:
    """Rejected deliveries per 1-hour arrival window, reason and source table."""
    rej = _deliveries(stream).where(F.col("status") != "accepted").withColumn("source_table", F.col("tag"))
    return _windowed(rej, "_event_time", "1 hour", "reason", "source_table", deliveries=F.count(F.lit(1)))


def changes_by_commit_minute(stream: DataFrame) -> DataFrame:
    """Accepted changes per minute of source commit time, dropping rows later than the watermark.

    Event time is the image's ATT_Rep_Time; a change whose commit minute closed
    more than ten minutes before the latest commit time seen is dropped.
    """
    decoded = decode(stream, PURCHASING).where(F.col("status") == "accepted")
    timed = decoded.withColumn(
        "_commit_time", typed_value(image_field(F.col("data"), "ATT_Rep_Time"), "X").cast("timestamp")
    ).where(F.col("_commit_time").isNotNull())
    timed = timed.withWatermark("_commit_time", WATERMARK).dropDuplicatesWithinWatermark(DELIVERY_ID)
    return _windowed(timed, "_commit_time", "1 minute", "tag", changes=F.count(F.lit(1)))


def write_append(agg: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append final windows to a Parquet folder, processing what is available now."""
    return (
        agg.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def end_marker(feed: DataFrame) -> DataFrame:
    """One empty record that arrives a day after the last one of a topic that has ended.

    Appended to the topic it moves the watermark past every open window, so the stream
    itself emits them. Its own window stays open and is never counted.
    """
    ahead = (F.max("kafka_ts") + F.expr("INTERVAL 1 DAY")).alias("kafka_ts")
    last = feed.agg(ahead, F.max("kafka_offset").alias("last"))
    return last.where(F.col("last").isNotNull()).select(
        F.lit(None).cast("string").alias("topic"),
        F.lit(-1).alias("kafka_partition"),
        F.col("last").alias("kafka_offset"),
        "kafka_ts",
        F.lit(None).cast("string").alias("msg_key"),
        F.lit(None).cast("string").alias("value"),
    )
