"""Decode the change topic: parse the envelope once, route by tag, classify.

Each landed record is parsed exactly once with ``from_json`` into the envelope
struct; routing, validation and typing then read the parsed columns. A delivery
is one distinct (kafka_partition, kafka_offset); rows landed twice are copies.

Outcome of a delivery, first that applies:
``malformed_json`` (the value is not an object whose message.data is an object),
``missing_table`` (the tag is absent or null), ``unknown_table`` (the tag is not
exactly one of the configured tags), ``null_key`` (a key field is null) and
``bad_value`` (a typed field does not convert). Otherwise it is ``accepted``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorflow.functions.values import (
    bad_values,
    change_sequence_number,
    first_null_key,
    image_field,
    row_key,
    typed_field_list,
    typed_projection_sql,
)
from mirrorflow.specs import ENVELOPE_SCHEMA, TableSpec

DELIVERY_ID = ["kafka_partition", "kafka_offset"]


def parse_envelope(feed: DataFrame) -> DataFrame:
    """Add the parsed envelope parts of each landed record.

    Adds: data and before (string maps), parsed, tag, operation, change_sequence,
    header_ts, transaction_id. Damaged values give parsed = false and null parts.
    The raw ``value`` is kept as the payload.
    """
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA)
    # A generator, because Spark would copy a plain expression into every filter on a parsed part.
    parsed = feed.select("*", F.inline(F.array(F.struct(env.alias("_env")))))
    data = F.col("_env.message.data")
    headers = F.col("_env.message.headers")
    is_parsed = data.isNotNull()
    return parsed.select(
        *[c for c in feed.columns],
        F.when(is_parsed, data).alias("data"),
        F.when(is_parsed, F.col("_env.message.beforeData")).alias("before"),
        is_parsed.alias("parsed"),
        F.when(is_parsed, image_field(data, "Table")).alias("tag"),
        F.when(is_parsed, headers.getField("operation")).alias("operation"),
        F.when(is_parsed, headers.getField("changeSequence")).alias("change_sequence"),
        F.when(is_parsed, headers.getField("timestamp")).alias("header_ts"),
        F.when(is_parsed, headers.getField("transactionId")).alias("transaction_id"),
    )


def _per_tag(specs: Mapping[str, TableSpec], build) -> Column:
    """CASE over the configured tags, applying build(spec) to the matching one."""
    expr = None
    for tag, spec in specs.items():
        cond = F.col("tag") == F.lit(tag)
        expr = F.when(cond, build(spec)) if expr is None else expr.when(cond, build(spec))
    return expr


def _first_bad_field(fields: Column) -> Column:
    """Name of the first of ``fields`` that holds a bad value; null if none does."""
    return F.get(bad_values(F.col("data"), fields), F.lit(0))["name"]


def classify(parsed: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Add route, reason, field and status to parsed deliveries.

    route: the tag when it is exactly a configured tag, else null.
    reason: null when accepted. field: the first null key field (key order) or
    the first bad field (field-list order); otherwise null.
    """
    data = F.col("data")
    known = F.col("tag").isin(list(specs))
    routed = parsed.withColumn("route", F.when(F.col("parsed") & known, F.col("tag")))
    checked = routed.withColumn(
        "_null_key", F.when(F.col("route").isNotNull(), _per_tag(specs, lambda s: first_null_key(data, s)))
    ).withColumn("_bad_field", _first_bad_field(F.when(F.col("route").isNotNull(), _per_tag(specs, typed_field_list))))
    reason = (
        F.when(~F.col("parsed"), F.lit("malformed_json"))
        .when(F.col("tag").isNull(), F.lit("missing_table"))
        .when(~known, F.lit("unknown_table"))
        .when(F.col("_null_key").isNotNull(), F.lit("null_key"))
        .when(F.col("_bad_field").isNotNull(), F.lit("bad_value"))
    )
    return (
        checked.withColumn("reason", reason)
        .withColumn("field", F.coalesce("_null_key", "_bad_field"))
        .withColumn("status", F.coalesce(F.col("reason"), F.lit("accepted")))
        .drop("_null_key", "_bad_field")
    )


def decode(feed: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Parse and classify every landed record (copies included)."""
    return classify(parse_envelope(feed), specs)


def with_change_order(df: DataFrame) -> DataFrame:
    """Add the ``_ord`` struct that orders changes to one row.

    Change order: the change sequence as a number, null or empty first, then
    kafka_partition, then kafka_offset. Snapshot rows (``_src`` = 0) come first.
    """
    cs = change_sequence_number(F.col("change_sequence"))
    return df.withColumn(
        "_ord",
        F.struct(
            F.lit(1).alias("src"),
            F.coalesce(cs, F.lit(-1).cast("decimal(38,0)")).alias("cs"),
            F.col("kafka_partition").cast("int").alias("p"),
            F.col("kafka_offset").cast("long").alias("o"),
        ),
    )


def snapshot_order() -> Column:
    """The change order of a stored snapshot row: before every delivery."""
    return F.struct(
        F.lit(0).alias("src"),
        F.lit(-1).cast("decimal(38,0)").alias("cs"),
        F.lit(-1).cast("int").alias("p"),
        F.lit(-1).cast("long").alias("o"),
    )


def accepted_changes(decoded: DataFrame, spec: TableSpec, *extra: str) -> DataFrame:
    """Accepted deliveries of one tag as typed rows of its field list.

    ``decoded`` is either classified (has ``status``) or only parsed; in the
    latter case only this table's key and field checks are evaluated.
    Delivery metadata named in ``extra`` (operation, kafka_ts, ...) is kept
    beside the typed fields, with ``_ord``. Copies of one delivery are
    identical, so callers that need one row per delivery deduplicate on
    DELIVERY_ID.
    """
    if "route" in decoded.columns:
        routed = decoded.where(F.col("route") == F.lit(spec.tag))
    else:
        routed = decoded.where(F.col("parsed") & (F.col("tag") == F.lit(spec.tag)))
    keep = [c for c in dict.fromkeys(["data", "change_sequence", *DELIVERY_ID, *extra]) if c not in spec.names]
    if "status" in decoded.columns:
        accepted = routed.where(F.col("status") == "accepted")
    else:
        no_null_key = first_null_key(F.col("data"), spec).isNull()
        accepted = routed.where(no_null_key & _first_bad_field(typed_field_list(spec)).isNull())
    accepted = accepted.selectExpr(*typed_projection_sql(spec), *[f"`{c}`" for c in keep])
    accepted = with_change_order(accepted)
    return accepted.select(*spec.names, "_ord", *extra)


def bad_fields(decoded: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Every bad field of routed deliveries without null keys: (tag, field, raw).

    One row per (landed record, bad field); every bad field counts, not only the
    first. The field list per tag is exploded from a literal array, so the work
    stays in the JVM.
    """
    base = decoded.where(
        F.col("route").isNotNull() & (F.col("reason").isNull() | (F.col("reason") == "bad_value"))
    )
    found = bad_values(F.col("data"), _per_tag(specs, typed_field_list))
    return base.select(*DELIVERY_ID, "tag", "data", F.explode(found["name"]).alias("field")).select(
        *DELIVERY_ID, "tag", "field", F.element_at("data", F.col("field")).alias("raw_value")
    )


def key_string(spec: TableSpec) -> Column:
    """Row key of a mirror row of this spec, from its typed key columns."""
    return row_key(*[F.col(k) for k in spec.key])
