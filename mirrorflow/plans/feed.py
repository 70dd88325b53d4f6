"""Queries over the decoded topic: routing, rejects, accounting and auditing.

Every query takes (spark, data_dir) and returns a lazy DataFrame. Per-delivery
outputs drop landed copies on narrow, already-decoded rows, so the raw payload
is shuffled only where a query returns it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.functions.decode import DELIVERY_ID, bad_fields
from mirrorflow.functions.values import duckdb_typed_value_sql, image_field, row_key, typed_value
from mirrorflow.plans.context import FeedContext
from mirrorflow.session import new_work_dir, write_and_read
from mirrorflow.specs import EKPV, PURCHASING, TableSpec

LETTER_FOLDER = "source"  # folder column of the dead-letter table


def _tag_case(specs: dict[str, TableSpec], build) -> Column:
    expr = None
    for tag, spec in specs.items():
        cond = F.col("tag") == F.lit(tag)
        expr = F.when(cond, build(spec)) if expr is None else expr.when(cond, build(spec))
    return expr


def _field_list(specs: dict[str, TableSpec]) -> Column:
    """The configured field names of the delivery's tag, as an array."""
    return _tag_case(specs, lambda s: F.array(*[F.lit(n) for n in s.names]))


def _key_text(specs: dict[str, TableSpec]) -> Column:
    """Row key text of an image: its tag's key values joined by '+'."""
    return _tag_case(specs, lambda s: row_key(*[image_field(F.col("data"), k) for k in s.key]))


def image_key() -> Column:
    """Row key text of a routed image of any mirrored table."""
    return _key_text(PURCHASING)


def decode_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery: envelope headers, tag, commit time, order and outcome."""
    d = FeedContext(spark, data_dir).decoded
    parsed = F.col("parsed")
    out = d.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "tag",
        "operation",
        "change_sequence",
        "header_ts",
        "transaction_id",
        typed_value(image_field(F.col("data"), "ATT_Rep_Time"), "X").alias("rep_time"),
        image_field(F.col("data"), "EBELN").alias("ebeln"),
        F.when(parsed, F.size("data")).cast("int").alias("n_fields"),
        (parsed & F.col("before").isNotNull()).alias("has_before"),
        "status",
    )
    return out.dropDuplicates(DELIVERY_ID)


def route_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed deliveries whose tag is exactly one of the five tables, with their route."""
    d = FeedContext(spark, data_dir).decoded
    return d.where(F.col("route").isNotNull()).select(*DELIVERY_ID, "route").dropDuplicates(DELIVERY_ID)


def unknown_table_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed deliveries whose tag is missing, null or not a mirrored table."""
    d = FeedContext(spark, data_dir).decoded
    rejected = d.where(F.col("parsed") & F.col("reason").isin("missing_table", "unknown_table"))
    return rejected.select(*DELIVERY_ID, "reason", "tag", F.col("value").alias("payload")).dropDuplicates(
        DELIVERY_ID
    )


def project_fields(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Routed images of one table projected onto its field list as untyped text."""
    routed = decoded.where(F.col("route") == spec.tag)
    return routed.select(*DELIVERY_ID, *[image_field(F.col("data"), n).alias(n) for n in spec.names])


def project_shipping_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed EKPV image on the EKPV field list, in order, as text."""
    d = FeedContext(spark, data_dir).decoded
    return project_fields(d, EKPV).dropDuplicates(DELIVERY_ID)


def split_accepted_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed deliveries split into accepted and failed (null key or bad value)."""
    d = FeedContext(spark, data_dir).decoded
    routed = d.where(F.col("route").isNotNull())
    return routed.select(
        *DELIVERY_ID, "route", F.col("reason").isNull().alias("accepted"), "reason", "field"
    ).dropDuplicates(DELIVERY_ID)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Deliveries that are not accepted, with reason, first offending field and payload."""
    rejected = decoded.where(F.col("status") != "accepted")
    return rejected.select(
        *DELIVERY_ID,
        "kafka_ts",
        F.col("tag").alias("source_table"),
        "reason",
        "field",
        F.col("value").alias("payload"),
    )


def by_source(letters: DataFrame) -> DataFrame:
    """Add the folder column of the dead-letter table.

    The tag stays a column of its own: a folder name cannot tell an empty tag from a missing one.
    """
    return letters.withColumn(LETTER_FOLDER, F.col("source_table"))


def write_dead_letters(decoded: DataFrame) -> DataFrame:
    """Write every rejected delivery once, in folders by source table, and return the table read back."""
    path = new_work_dir(decoded.sparkSession, "dead_letters")
    letters = dead_letters(decoded).dropDuplicates(DELIVERY_ID)
    by_source(letters).write.partitionBy(LETTER_FOLDER).parquet(path)
    return decoded.sparkSession.read.schema(letters.schema).parquet(path).select(letters.columns)


def store_classified(decoded: DataFrame, *extra: str) -> DataFrame:
    """Write classified deliveries, with the payload of the rejected ones only, and read them back.

    A filter on the outcome then compares a stored column. Over the plan itself it would
    hold every check of every field once more, which is more code than Spark can compile.
    """
    payload = F.when(F.col("status") != "accepted", F.col("value")).alias("value")
    kept = ["kafka_ts", "tag", "reason", "field", "status", *extra]
    return write_and_read(decoded.select(*DELIVERY_ID, *kept, payload), "classified")


def dead_letter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside every delivery that is not accepted, with its reason and raw payload."""
    return write_dead_letters(store_classified(FeedContext(spark, data_dir).decoded))


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per tag and outcome; deliveries sum to the distinct offsets, rows to the table."""
    d = FeedContext(spark, data_dir).decoded.select(*DELIVERY_ID, "tag", F.col("status").alias("outcome"))
    per_delivery = d.groupBy(*DELIVERY_ID, "tag", "outcome").agg(F.count(F.lit(1)).alias("copies"))
    return per_delivery.groupBy("tag", "outcome").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("copies").cast("bigint").alias("landed_rows")
    )


def explode_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (delivery, field) of every parsed after-image, in text order."""
    d = FeedContext(spark, data_dir).decoded.where(F.col("parsed"))
    exploded = d.select(*DELIVERY_ID, "tag", F.posexplode("data").alias("pos", "field", "value"))
    return exploded.select(
        *DELIVERY_ID, "tag", (F.col("pos") + 1).cast("int").alias("position"), "field", "value"
    ).dropDuplicates([*DELIVERY_ID, "position"])


def discover_table_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, every field seen in after-images, its earliest position and frequency."""
    d = FeedContext(spark, data_dir).decoded.where(F.col("parsed") & F.col("tag").isNotNull())
    once = d.select(*DELIVERY_ID, "tag", F.map_keys("data").alias("names")).dropDuplicates(DELIVERY_ID)
    exploded = once.select("tag", "names", F.posexplode("names").alias("pos", "field"))
    first = exploded.where(F.array_position("names", F.col("field")) == F.col("pos") + 1)  # an image can repeat a name
    return first.groupBy("tag", "field").agg(
        (F.min("pos") + 1).cast("int").alias("first_position"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that failed type conversion, by table, field and raw text."""
    d = FeedContext(spark, data_dir).decoded
    bad = bad_fields(d, PURCHASING).dropDuplicates([*DELIVERY_ID, "field"])
    return bad.groupBy("tag", "field", "raw_value").agg(F.count(F.lit(1)).alias("deliveries"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and table: fields beyond the configured list, and listed fields absent."""
    d = FeedContext(spark, data_dir).decoded.where(F.col("route").isNotNull())
    fields = _field_list(PURCHASING)
    extra = F.array_distinct(F.filter(F.map_keys("data"), lambda k: ~F.array_contains(fields, k)))
    missing = F.filter(fields, lambda f: ~F.map_contains_key(F.col("data"), f))
    per_delivery = d.select(
        *DELIVERY_ID,
        F.to_date("kafka_ts").alias("day"),
        "tag",
        F.concat(
            F.transform(extra, lambda f: F.struct(f.alias("field"), F.lit("extra").alias("kind"))),
            F.transform(missing, lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind"))),
        ).alias("drift"),
    ).dropDuplicates(DELIVERY_ID)
    exploded = per_delivery.select("day", "tag", F.explode("drift").alias("d"))
    return exploded.groupBy("day", "tag", "d.field", "d.kind").agg(F.count(F.lit(1)).alias("deliveries"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, nulls, blanks and distinct values of every configured field."""
    ctx = FeedContext(spark, data_dir)
    acc = ctx.accepted().select(*DELIVERY_ID, "tag", "data").dropDuplicates(DELIVERY_ID)
    fields = _field_list(PURCHASING)
    cells = acc.select(
        "tag",
        F.explode(
            F.transform(
                fields,
                lambda f: F.struct(
                    f.alias("field"),
                    F.map_contains_key(F.col("data"), f).alias("present"),
                    F.element_at(F.col("data"), f).alias("v"),
                ),
            )
        ).alias("c"),
    ).select("tag", "c.field", "c.present", F.when(F.col("c.present"), F.col("c.v")).alias("v"))
    return cells.groupBy("tag", "field").agg(
        F.count_if(F.col("present")).alias("present"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.trim(F.col("v")) == "").alias("blanks"),
        F.count_distinct("v").alias("distinct_values"),
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value texts delivered at two or more distinct offsets.

    Groups by the SHA-256 of the text rather than the text itself, so the
    shuffle carries 64-character keys instead of whole payloads.
    """
    d = FeedContext(spark, data_dir).decoded.where(F.col("value").isNotNull())
    per_delivery = d.select(
        F.sha2(F.col("value"), 256).alias("value_sha256"), *DELIVERY_ID, "kafka_ts", "tag"
    ).dropDuplicates(DELIVERY_ID)
    grouped = per_delivery.groupBy("value_sha256").agg(
        F.first("tag", ignorenulls=True).alias("tag"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def _accepted_updates(ctx: FeedContext) -> DataFrame:
    acc = ctx.accepted().where((F.col("operation") == "UPDATE") & F.col("before").isNotNull())
    return acc.select(*DELIVERY_ID, "tag", "data", "before", _key_text(PURCHASING).alias("row_key"))


def field_diffs(ctx: FeedContext) -> DataFrame:
    """Fields (other than ATT_Rep_Time) whose text differs between before and after image."""
    upd = _accepted_updates(ctx)
    names = F.array_distinct(F.concat(F.map_keys("data"), F.map_keys("before")))
    names = F.filter(names, lambda f: f != F.lit("ATT_Rep_Time"))
    exploded = upd.select(*DELIVERY_ID, "tag", "row_key", "data", "before", F.explode(names).alias("field"))
    diffs = exploded.select(
        *DELIVERY_ID,
        "tag",
        "row_key",
        "field",
        F.element_at("before", F.col("field")).alias("old_value"),
        F.element_at("data", F.col("field")).alias("new_value"),
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return diffs.dropDuplicates([*DELIVERY_ID, "field"])


def update_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every accepted update, each field whose value changed, with old and new text."""
    return field_diffs(FeedContext(spark, data_dir))


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field changes in accepted updates, per table."""
    ctx = FeedContext(spark, data_dir)
    changed = field_diffs(ctx).groupBy("tag", "field").agg(F.count(F.lit(1)).alias("updates_changed"))
    totals = (
        _accepted_updates(ctx)
        .select(*DELIVERY_ID, "tag")
        .dropDuplicates(DELIVERY_ID)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("updates_total"))
    )
    return changed.join(totals, "tag").select(
        "tag",
        "field",
        "updates_changed",
        "updates_total",
        (F.col("updates_changed") / F.col("updates_total")).cast("double").alias("share"),
    )


def transaction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted changes per source transaction: count, tables touched, arrival spread."""
    acc = FeedContext(spark, data_dir).accepted().where(F.col("transaction_id").isNotNull())
    per_delivery = acc.select(*DELIVERY_ID, "transaction_id", "tag", "kafka_ts").dropDuplicates(DELIVERY_ID)
    return per_delivery.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.array_sort(F.collect_set("tag")).alias("tags"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )


# Reference SQL (DuckDB, over the tables as views named like the files) for
# queries whose result plain SQL states exactly; tests compare them.
PARSED_FEED_SQL = """
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value,
           json_extract_string(v, '$.message.data.Table') AS tag
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM po_change_feed)
    WHERE json_type(v, '$.message.data') = 'OBJECT'
"""

ROUTED_DELIVERIES_SQL = f"""
    SELECT kafka_partition, kafka_offset, tag AS route
    FROM ({PARSED_FEED_SQL})
    WHERE tag IN ('EKKO', 'EKPO', 'EKET', 'EKPV', 'EKBE')
"""

UNKNOWN_TAG_REJECTS_SQL = f"""
    SELECT kafka_partition, kafka_offset,
           CASE WHEN tag IS NULL THEN 'missing_table' ELSE 'unknown_table' END AS reason,
           tag, value AS payload
    FROM ({PARSED_FEED_SQL})
    WHERE tag IS NULL OR tag NOT IN ('EKKO', 'EKPO', 'EKET', 'EKPV', 'EKBE')
"""


def _duck_outcome_sql() -> str:
    """DuckDB SQL: every landed row with tag, route, reason and first offending field."""
    def raw(n: str) -> str:
        return f"json_extract_string(v, '$.message.data.{n}')"

    null_key, bad = [], []
    for tag, spec in PURCHASING.items():
        nk = ", ".join(f"CASE WHEN {raw(k)} IS NULL THEN '{k}' END" for k in spec.key)
        null_key.append(f"WHEN '{tag}' THEN coalesce({nk})")
        checks = [
            f"CASE WHEN trim({raw(n)}) <> '' AND ({duckdb_typed_value_sql(raw(n), k)}) IS NULL THEN '{n}' END"
            for n, k in spec.typed_fields
        ]
        bad.append(f"WHEN '{tag}' THEN coalesce({', '.join(checks)})")
    tags = ", ".join(f"'{t}'" for t in PURCHASING)
    return (
        "WITH valid AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM po_change_feed), "
        "parsed AS (SELECT *, coalesce(json_type(v, '$.message.data') = 'OBJECT', false) AS parsed FROM valid), "
        "tagged AS (SELECT *, CASE WHEN parsed THEN json_extract_string(v, '$.message.data.Table') END AS tag "
        "FROM parsed), "
        f"checked AS (SELECT *, CASE WHEN tag IN ({tags}) THEN tag END AS route, "
        f"CASE tag {' '.join(null_key)} END AS null_key, CASE tag {' '.join(bad)} END AS bad_field FROM tagged) "
        "SELECT kafka_partition, kafka_offset, kafka_ts, value, tag, route, "
        "CASE WHEN NOT parsed THEN 'malformed_json' WHEN tag IS NULL THEN 'missing_table' "
        "WHEN route IS NULL THEN 'unknown_table' WHEN null_key IS NOT NULL THEN 'null_key' "
        "WHEN bad_field IS NOT NULL THEN 'bad_value' END AS reason, "
        "CASE WHEN route IS NULL THEN NULL ELSE coalesce(null_key, bad_field) END AS field FROM checked"
    )


# Reference SQL (DuckDB) over the classified feed; tests compare them.
OUTCOME_SQL = _duck_outcome_sql()
DEAD_LETTERS_SQL = (
    f"SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, tag AS source_table, reason, field, "
    f"value AS payload FROM ({OUTCOME_SQL}) WHERE reason IS NOT NULL"
)
SPLIT_ACCEPTED_FAILED_SQL = (
    f"SELECT DISTINCT kafka_partition, kafka_offset, route, reason IS NULL AS accepted, reason, field "
    f"FROM ({OUTCOME_SQL}) WHERE route IS NOT NULL"
)
MESSAGE_ACCOUNTING_SQL = (
    f"SELECT tag, coalesce(reason, 'accepted') AS outcome, "
    f"count(DISTINCT (kafka_partition, kafka_offset)) AS deliveries, count(*) AS landed_rows "
    f"FROM ({OUTCOME_SQL}) GROUP BY ALL"
)
TRANSACTION_SIZES_SQL = (
    "SELECT transaction_id, count(*) AS deliveries, list_sort(list(DISTINCT tag)) AS tags, "
    "min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts FROM ("
    "SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, tag, "
    "json_extract_string(value, '$.message.headers.transactionId') AS transaction_id "
    f"FROM ({OUTCOME_SQL}) WHERE reason IS NULL) WHERE transaction_id IS NOT NULL GROUP BY transaction_id"
)
