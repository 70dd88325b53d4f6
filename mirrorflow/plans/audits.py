"""Audits of the replication: rows to extract again, changes that got lost, and transfers under way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorflow.functions.decode import DELIVERY_ID, accepted_changes, key_string, snapshot_order, with_change_order
from mirrorflow.functions.values import image_field, is_bad_value, typed_value
from mirrorflow.operators.golden import DELIVERY_BEWTP, DELIVERY_VGABE, transfer_headers
from mirrorflow.plans.context import FeedContext
from mirrorflow.plans.feed import image_key
from mirrorflow.session import write_and_read
from mirrorflow.specs import PURCHASING, TableSpec

UNCOMPARED = ("ATT_Rep_Time", "Table")  # delivery metadata inside an image


def _named_changes(ctx: FeedContext) -> DataFrame:
    """Accepted and rejected messages that name a row, each message once, at its first arrival.

    Rejects without a usable image name their row in the message key (``TAG+key values``).
    A redelivered message is no new change, so only its first arrival counts.
    """
    key_tag = F.substring_index("msg_key", "+", 1)
    by_image = F.col("status").isin("accepted", "bad_value")
    by_key = F.col("status").isin("malformed_json", "missing_table") & F.col("msg_key").contains("+")
    rows = with_change_order(ctx.decoded).select(
        F.when(by_image, F.col("tag")).when(by_key, key_tag).alias("tag"),
        F.when(by_image, image_key()).when(by_key, F.expr("substring(msg_key, instr(msg_key, '+') + 1)")).alias("row_key"),
        (F.col("status") == "accepted").alias("accepted"),
        "parsed",
        F.col("_ord").alias("changed"),
        F.struct("kafka_ts", *DELIVERY_ID).alias("arrived"),
        "msg_key",
        F.sha2("value", 256).alias("message"),
    )
    rows = rows.where(F.col("tag").isin(list(PURCHASING)))
    fields = ["tag", "row_key", "accepted", "parsed", "changed"]
    first = rows.groupBy("msg_key", "message").agg(
        F.min_by(F.struct(*fields), F.col("arrived")).alias("v"), F.min("arrived").alias("arrived")
    )
    return first.select("v.*", "arrived")


def rows_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose latest change was rejected, so their mirror rows are out of date."""
    ctx = FeedContext(spark, data_dir)
    changes = write_and_read(_named_changes(ctx), "named_changes")
    key = ["tag", "row_key"]
    rejected = changes.where(~F.col("accepted"))
    applied = (
        changes.where("accepted")
        .join(rejected.select(*key).distinct(), key, "left_semi")
        .groupBy(*key)
        .agg(F.max("changed").alias("last_changed"), F.max("arrived").alias("last_arrived"))
    )
    # A damaged message has no change sequence; only its arrival can be compared.
    superseded = F.when(F.col("parsed"), F.col("last_changed") > F.col("changed")).otherwise(
        F.col("last_arrived") > F.col("arrived")
    )
    still_open = rejected.join(applied, key, "left").where(~F.coalesce(superseded, F.lit(False)))
    rows = still_open.groupBy(*key).agg(
        F.count(F.lit(1)).alias("open_changes"),
        F.min("arrived.kafka_ts").alias("first_ts"),
        F.max(F.col("last_arrived").isNotNull()).alias("_applied"),
    )
    stored = reduce(
        DataFrame.unionByName,
        [ctx.snapshot(t).select(F.lit(t).alias("tag"), key_string(s).alias("row_key")) for t, s in PURCHASING.items()],
    )
    found = stored.distinct().withColumn("_stored", F.lit(True))
    return rows.join(found, key, "left").select(
        *key, "open_changes", "first_ts", (F.col("_applied") | F.col("_stored").isNotNull()).alias("in_mirror")
    )


def _lost_changes(ctx: FeedContext, spec: TableSpec) -> DataFrame:
    """Versions of one table whose before-image is not the version before them."""
    key = list(spec.key)
    compared = [(n, k) for n, k in spec.fields if n not in UNCOMPARED]
    image = F.struct(*[F.col(n) for n, _ in compared]).alias("image")
    changes = accepted_changes(ctx.parsed, spec, "before", "change_sequence", "value")
    changes = changes.select(*key, image, "before", "change_sequence", "_ord", F.sha2("value", 256).alias("message"))
    # Messages with the same text are one change, placed at the first of them.
    versions = changes.groupBy(*key, "message").agg(
        F.min_by(F.struct("image", "before", "change_sequence"), F.col("_ord")).alias("v"), F.min("_ord").alias("_ord")
    ).select(*key, "v.*", "_ord")
    stored = ctx.snapshot(spec.tag).select(*key, image, snapshot_order().alias("_ord"))
    previous = F.lag("image").over(Window.partitionBy(*key).orderBy("_ord"))
    changed = versions.unionByName(stored, allowMissingColumns=True).withColumn("previous", previous)

    def differs(name: str, kind: str) -> Column:
        raw = image_field(F.col("before"), name)
        same = typed_value(raw, kind).eqNullSafe(F.col("previous").getField(name))
        return ~same if kind in ("S", "H") else ~same | F.coalesce(is_bad_value(raw, kind), F.lit(False))

    differing = F.array_compact(F.array(*[F.when(differs(n, k), F.lit(n)) for n, k in compared]))
    no_version = F.col("previous").isNull()
    return (
        changed.where(F.col("before").isNotNull())
        .select(
            F.col("_ord.p").alias("kafka_partition"),
            F.col("_ord.o").alias("kafka_offset"),
            F.lit(spec.tag).alias("tag"),
            key_string(spec).alias("row_key"),
            "change_sequence",
            F.when(no_version, F.lit("no_version")).otherwise(F.lit("mismatch")).alias("gap"),
            F.when(no_version, F.array().cast("array<string>")).otherwise(differing).alias("fields"),
        )
        .where((F.col("gap") == "no_version") | (F.size("fields") > 0))
    )


def lost_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted changes whose before-image shows that an earlier change never arrived."""
    ctx = FeedContext(spark, data_dir)
    return reduce(DataFrame.unionByName, [_lost_changes(ctx, spec) for spec in PURCHASING.values()])


def transfer_item_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of every stock-transfer item: ordered, scheduled, delivered, issued, received and in transit."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    key = ["EBELN", "EBELP"]
    headers = transfer_headers(ctx.mirror("EKKO", ["BSART"]))
    items = ctx.mirror("EKPO", ["MATNR", "WERKS", "LOEKZ", "ELIKZ", "MENGE"]).join(headers, "EBELN", "left_semi")
    # Each side is summed by itself, so neither multiplies the other.
    scheduled = ctx.mirror("EKET", ["MENGE"]).groupBy(*key).agg(F.sum("MENGE").alias("scheduled"))

    def total(kind: Column) -> Column:
        return F.sum(F.when(kind, F.col("MENGE")))

    history = ctx.mirror("EKBE", ["BEWTP", "MENGE"]).groupBy(*key).agg(
        total((F.col("BEWTP") == DELIVERY_BEWTP) & (F.col("VGABE") == DELIVERY_VGABE)).alias("delivered"),
        total(F.col("BEWTP") == "U").alias("issued"),
        total(F.col("BEWTP") == "E").alias("received"),
    )
    sums = ["scheduled", "delivered", "issued", "received"]
    filled = [F.coalesce(c, F.lit(0)).cast("decimal(23,3)").alias(c) for c in sums]
    rows = items.join(scheduled, key, "left").join(history, key, "left").select(
        "MANDT", *key, "MATNR", "WERKS", "LOEKZ", "ELIKZ", F.col("MENGE").alias("ordered"), *filled
    )
    return rows.withColumn("in_transit", (F.col("issued") - F.col("received")).cast("decimal(24,3)"))
