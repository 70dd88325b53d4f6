"""Queries over the current mirrors: upserted state, history, joins and audits.

The current mirror of a table is the last version per key, in change order,
among its stored snapshot row and its accepted deliveries; see
``mirrorflow.operators.mirror``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorflow.functions.decode import DELIVERY_ID, accepted_changes, classify, key_string, snapshot_order
from mirrorflow.functions.values import (
    change_sequence_number,
    duckdb_typed_value_sql,
    image_field,
    rounded_line_amount,
    row_key,
    unit_price,
)
from mirrorflow.operators.golden import LOOKUP_LANGUAGE, qualifying_deliveries, transfer_headers
from mirrorflow.operators.mirror import latest_per_key
from mirrorflow.operators.stored_mirror import StoredMirror
from mirrorflow.plans.context import FeedContext
from mirrorflow.plans.feed import store_classified, write_dead_letters
from mirrorflow.session import new_work_dir
from mirrorflow.specs import EKET, EKPO, PURCHASING

ITEMS_AS_OF = "2026-03-05 12:00:00"  # the arrival instant items_as_of reconstructs
LOW_SENTINEL = "0101-01-01"  # the ERP's "no date" low value
HIGH_SENTINEL = "9999-12-31"  # the ERP's "open end" high value


def _sync(tag: str):
    spec = PURCHASING[tag]

    def sync(spark: SparkSession, data_dir: str) -> DataFrame:
        ctx = FeedContext(spark, data_dir)
        checked = classify(ctx.parsed.where(F.col("tag") == tag), {tag: spec})
        deliveries = store_classified(checked, "route", "change_sequence", "data")
        write_dead_letters(deliveries)
        return ctx.stored_mirror(tag, deliveries).select(*spec.names)

    sync.__name__ = f"sync_mirror_{tag.lower()}"
    sync.__doc__ = (
        f"Upsert accepted {tag} changes into the stored {spec.description} mirror and return it; "
        "its rejects go to a dead-letter table."
    )
    return sync


sync_mirror_headers = _sync("EKKO")
sync_mirror_items = _sync("EKPO")
sync_mirror_schedules = _sync("EKET")
sync_mirror_shipping = _sync("EKPV")
sync_mirror_history = _sync("EKBE")


def item_mirror_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item mirror as a partitioned table, brought up to date by the last day's deliveries alone.

    Snapshot and earlier deliveries are stored first; the last day then rewrites
    only the partitions that hold its orders.
    """
    ctx = FeedContext(spark, data_dir)
    checked = classify(ctx.parsed.where(F.col("tag") == "EKPO"), {"EKPO": EKPO})
    deliveries = store_classified(checked, "route", "change_sequence", "data")
    mirror = StoredMirror(spark, new_work_dir(spark, "item_mirror"), EKPO).create(ctx.snapshot("EKPO"))
    last_day = deliveries.agg(F.date_trunc("day", F.max("kafka_ts")).cast("timestamp_ntz")).first()[0]
    if last_day is not None:
        for batch in (F.col("kafka_ts") < F.lit(last_day), F.col("kafka_ts") >= F.lit(last_day)):
            mirror.apply(accepted_changes(deliveries.where(batch), EKPO))
    return mirror.rows().select(*EKPO.names)


def latest_schedule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last accepted schedule-line change per key, ignoring the snapshot."""
    ctx = FeedContext(spark, data_dir)
    changes = accepted_changes(
        ctx.parsed, EKET, "operation", "change_sequence", "kafka_partition", "kafka_offset"
    ).select(*EKET.key, "WEMNG", "GLMNG", "operation", "change_sequence", *DELIVERY_ID, "_ord")
    last = latest_per_key(changes, list(EKET.key))
    versions = changes.groupBy(*EKET.key).agg(
        (F.count_distinct("change_sequence") + F.max(F.col("change_sequence").isNull().cast("int"))).alias(
            "versions"
        )
    )
    return last.join(versions, list(EKET.key)).select(
        *EKET.key, "operation", "change_sequence", *DELIVERY_ID, "WEMNG", "GLMNG", "versions"
    )


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order item as a validity interval.

    Deliveries with the same change sequence and the same value text (such as
    redeliveries) form one version, placed at its earliest position.
    """
    ctx = FeedContext(spark, data_dir)
    key = list(EKPO.key)
    changes = accepted_changes(
        ctx.parsed, EKPO, "operation", "change_sequence", "value"
    ).select(*key, "MENGE", "NETPR", "LOEKZ", "ELIKZ", "ATT_Rep_Time", "operation", "change_sequence",
             F.sha2("value", 256).alias("vh"), "_ord")
    grouped = changes.groupBy(*key, F.col("change_sequence").alias("cs_text"), "vh").agg(
        F.min_by(F.struct("MENGE", "NETPR", "LOEKZ", "ELIKZ", "ATT_Rep_Time", "operation"), F.col("_ord")).alias("v"),
        F.min("_ord").alias("_ord"),
    )
    deliveries = grouped.select(*key, "v.*", F.col("cs_text").alias("change_sequence"), "_ord")
    snap = ctx.snapshot("EKPO").select(
        *key, "MENGE", "NETPR", "LOEKZ", "ELIKZ", "ATT_Rep_Time", F.lit("SNAPSHOT").alias("operation"),
        F.lit(None).cast("string").alias("change_sequence"),
        snapshot_order().alias("_ord"),
    )
    w = Window.partitionBy(*key).orderBy("_ord")
    versions = snap.unionByName(deliveries)
    return versions.select(
        *key,
        F.row_number().over(w).cast("int").alias("version"),
        "operation",
        "change_sequence",
        F.col("ATT_Rep_Time").alias("valid_from"),
        F.lead("ATT_Rep_Time").over(w).alias("valid_to"),
        F.lead("_ord").over(w).isNull().alias("is_current"),
        "MENGE",
        "NETPR",
        "LOEKZ",
        "ELIKZ",
    )


def items_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-item mirror as it stood at a fixed arrival instant."""
    ctx = FeedContext(spark, data_dir, before=ITEMS_AS_OF)
    return ctx.mirror("EKPO", ["MENGE", "NETPR", "LOEKZ", "ELIKZ", "AEDAT", "ATT_Rep_Time"]).select(
        *EKPO.key, "MENGE", "NETPR", "LOEKZ", "ELIKZ", "AEDAT", "ATT_Rep_Time"
    )


def item_mirror_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items that are new or changed between the snapshot and the current mirror."""
    ctx = FeedContext(spark, data_dir)
    key = list(EKPO.key)
    current = ctx.mirror("EKPO")
    snap = ctx.snapshot("EKPO")
    snap_cols = snap.select(*key, F.struct(*[F.col(c) for c in EKPO.names]).alias("_old"), F.lit(True).alias("_in_snap"))
    applied = (
        ctx.accepted()
        .where(F.col("route") == "EKPO")
        .select(*DELIVERY_ID, *[F.col("data").getItem(k).alias(k) for k in key])
        .dropDuplicates(DELIVERY_ID)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions_applied"))
    )
    new = current.select(*key, F.struct(*[F.col(c) for c in EKPO.names]).alias("_new"))
    joined = new.join(snap_cols, key, "left").join(applied, key, "left")
    change = F.when(F.col("_in_snap").isNull(), F.lit("new")).when(
        ~F.col("_new").eqNullSafe(F.col("_old")), F.lit("changed")
    )
    return joined.select(
        *key, change.alias("change"), F.coalesce("versions_applied", F.lit(0)).cast("bigint").alias("versions_applied")
    ).where(F.col("change").isNotNull())


def deleted_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows whose winning version is a DELETE message (the row is kept)."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    parts = []
    for tag, spec in PURCHASING.items():
        m = ctx.mirror_with_meta(tag, "operation", "kafka_ts", "change_sequence", columns=["LOEKZ"])
        loekz = F.col("LOEKZ") if "LOEKZ" in spec.names and tag in ("EKKO", "EKPO") else F.lit(None).cast("string")
        parts.append(
            m.where(F.col("operation") == "DELETE").select(
                F.lit(tag).alias("table"),
                key_string(spec).alias("row_key"),
                "kafka_ts",
                "change_sequence",
                loekz.alias("LOEKZ"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current child rows whose order has no current header under any client."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    headers = ctx.mirror("EKKO", ["EBELN"]).select("EBELN").distinct()
    parts = []
    for tag in ("EKPO", "EKET", "EKPV", "EKBE"):
        spec = PURCHASING[tag]
        child = ctx.mirror(tag, list(spec.key)).join(headers, "EBELN", "left_anti")
        parts.append(child.select(F.lit(tag).alias("table"), key_string(spec).alias("row_key"), "EBELN"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def client_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose current header and items carry different clients."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    h = ctx.mirror("EKKO", ["MANDT"]).groupBy("EBELN").agg(F.array_sort(F.collect_set("MANDT")).alias("header_clients"))
    i = ctx.mirror("EKPO", ["MANDT"]).groupBy("EBELN").agg(F.array_sort(F.collect_set("MANDT")).alias("item_clients"))
    both = h.join(i, "EBELN")
    return both.where(F.size(F.array_union("header_clients", "item_clients")) > 1)


def sentinel_date_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel and null counts for every date field of the five current mirrors."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    low = F.lit(LOW_SENTINEL).cast("date")
    high = F.lit(HIGH_SENTINEL).cast("date")
    parts = []
    for tag, spec in PURCHASING.items():
        if not spec.date_fields:
            continue
        m = ctx.mirror(tag, spec.date_fields)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in spec.date_fields:
            aggs += [
                F.count_if(F.col(f) == low).alias(f"{f}__low"),
                F.count_if(F.col(f) == high).alias(f"{f}__high"),
                F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"),
            ]
        counts = m.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"{f}__low").alias("low"),
                        F.col(f"{f}__high").alias("high"),
                        F.col(f"{f}__nulls").alias("nulls"),
                    )
                    for f in spec.date_fields
                ]
            )
        )
        parts.append(
            counts.select(F.lit(tag).alias("table"), "rows", rows.alias("r")).select(
                "table", "r.field", "rows", "r.low", "r.high", "r.nulls"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price and rounded line amount of every current item."""
    m = FeedContext(spark, data_dir).mirror("EKPO", ["MENGE", "NETPR"])
    return m.select(
        *EKPO.key,
        "MENGE",
        "NETPR",
        unit_price(F.col("MENGE"), F.col("NETPR")).alias("unit_price"),
        rounded_line_amount(F.col("MENGE"), F.col("NETPR")).alias("line_amount"),
    )


def filter_transfer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current headers whose order type is exactly UB or STO."""
    m = FeedContext(spark, data_dir).mirror("EKKO", ["BSART", "LOEKZ", "AEDAT", "RESWK"])
    return transfer_headers(m).select("MANDT", "EBELN", "BSART", "LOEKZ", "AEDAT", "RESWK")


def filter_lookup_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """English rows of both text lookups."""
    ctx = FeedContext(spark, data_dir)
    c = ctx.confirm_texts.where(F.col("SPRAS") == LOOKUP_LANGUAGE).select(
        F.lit("confirm_key_texts").alias("lookup"), "MANDT", F.col("BSTAE").alias("code"), F.col("BSBEZ").alias("text")
    )
    s = ctx.ship_texts.where(F.col("SPRAS") == LOOKUP_LANGUAGE).select(
        F.lit("ship_instr_texts").alias("lookup"), "MANDT", F.col("EVERS").alias("code"), F.col("EVTXT").alias("text")
    )
    return c.unionByName(s)


def filter_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current history rows that count as golden-record deliveries."""
    m = FeedContext(spark, data_dir).mirror("EKBE", ["BEWTP", "MENGE"])
    return qualifying_deliveries(m).select(*PURCHASING["EKBE"].key, "MENGE")


def join_schedule_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current schedule line paired with its current item (any client)."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    s = ctx.mirror("EKET", ["EINDT", "MENGE"]).select(
        F.col("MANDT").alias("SCHED_MANDT"), "EBELN", "EBELP", "ETENR", "EINDT", F.col("MENGE").alias("SCHED_QTY")
    )
    i = ctx.mirror("EKPO", ["MENGE", "NETPR"]).select(
        "EBELN", "EBELP", F.col("MANDT").alias("ITEM_MANDT"), F.col("MENGE").alias("ITEM_QTY"), "NETPR"
    )
    return s.join(i, ["EBELN", "EBELP"]).select(
        "SCHED_MANDT", "EBELN", "EBELP", "ETENR", "EINDT", "SCHED_QTY", "ITEM_MANDT", "ITEM_QTY", "NETPR"
    )


def join_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current item with its stock-transfer header (any client)."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    i = ctx.mirror("EKPO", ["WERKS"]).select(F.col("MANDT").alias("ITEM_MANDT"), "EBELN", "EBELP", "WERKS")
    h = transfer_headers(ctx.mirror("EKKO", ["BSART", "RESWK", "LIFNR"])).select(
        F.col("MANDT").alias("HEADER_MANDT"), "EBELN", "BSART", "RESWK", "LIFNR"
    )
    return i.join(h, "EBELN").select(
        "ITEM_MANDT", "EBELN", "EBELP", "WERKS", "HEADER_MANDT", "BSART", "RESWK", "LIFNR"
    )


def join_shipping_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current item with its optional shipping rows."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    i = ctx.mirror("EKPO", ["EBELP"]).select("MANDT", "EBELN", "EBELP")
    s = ctx.mirror("EKPV", ["LPRIO", "VSBED"]).select(F.col("MANDT").alias("SHIP_MANDT"), "EBELN", "EBELP", "LPRIO", "VSBED")
    return i.join(s, ["EBELN", "EBELP"], "left").select("MANDT", "EBELN", "EBELP", "SHIP_MANDT", "LPRIO", "VSBED")


def join_confirmation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current item with the English text of its confirmation key, if any."""
    ctx = FeedContext(spark, data_dir)
    i = ctx.mirror("EKPO", ["BSTAE"]).select("MANDT", "EBELN", "EBELP", "BSTAE")
    t = ctx.confirm_texts.where(F.col("SPRAS") == LOOKUP_LANGUAGE).select(
        F.col("MANDT").alias("TEXT_MANDT"), "BSTAE", "BSBEZ"
    )
    return i.join(t, "BSTAE", "left").select("MANDT", "EBELN", "EBELP", "BSTAE", "TEXT_MANDT", "BSBEZ")


def join_shipping_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current item with the English text of its shipping instruction, if any."""
    ctx = FeedContext(spark, data_dir)
    i = ctx.mirror("EKPO", ["EVERS"]).select("MANDT", "EBELN", "EBELP", "EVERS")
    t = ctx.ship_texts.where(F.col("SPRAS") == LOOKUP_LANGUAGE).select(
        F.col("MANDT").alias("TEXT_MANDT"), "EVERS", "EVTXT"
    )
    return i.join(t, "EVERS", "left").select("MANDT", "EBELN", "EBELP", "EVERS", "TEXT_MANDT", "EVTXT")


def join_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying delivery attached to its current item (any client)."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    i = ctx.mirror("EKPO", ["EBELP"]).select(F.col("MANDT").alias("ITEM_MANDT"), "EBELN", "EBELP")
    h = qualifying_deliveries(ctx.mirror("EKBE", ["BEWTP", "MENGE"])).select(
        F.col("MANDT").alias("HIST_MANDT"), "EBELN", "EBELP", "ZEKKN", "GJAHR", "BELNR", "BUZEI", "MENGE"
    )
    return i.join(h, ["EBELN", "EBELP"]).select(
        "ITEM_MANDT", "EBELN", "EBELP", "HIST_MANDT", "ZEKKN", "GJAHR", "BELNR", "BUZEI", "MENGE"
    )


def unmatched_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes that have no English lookup text, with the items carrying them."""
    ctx = FeedContext(spark, data_dir)
    items = ctx.mirror("EKPO", ["BSTAE", "EVERS"]).select("BSTAE", "EVERS")
    parts = []
    for lookup, table, code in (
        ("confirm_key_texts", ctx.confirm_texts, "BSTAE"),
        ("ship_instr_texts", ctx.ship_texts, "EVERS"),
    ):
        english = table.where(F.col("SPRAS") == LOOKUP_LANGUAGE).select(code).distinct()
        counts = items.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("items"))
        parts.append(
            counts.join(english, code, "left_anti").select(
                F.lit(lookup).alias("lookup"), F.col(code).alias("code"), "items"
            )
        )
    return parts[0].unionByName(parts[1])


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted changes that arrived after a later change of the same row."""
    ctx = FeedContext(spark, data_dir)
    acc = ctx.accepted()
    key_text = None
    for tag, spec in PURCHASING.items():
        k = row_key(*[image_field(F.col("data"), f) for f in spec.key])
        key_text = F.when(F.col("tag") == tag, k) if key_text is None else key_text.when(F.col("tag") == tag, k)
    rows = acc.select(
        *DELIVERY_ID, "kafka_ts", "tag", key_text.alias("row_key"), "change_sequence"
    ).dropDuplicates(DELIVERY_ID)
    cs = F.coalesce(change_sequence_number(F.col("change_sequence")), F.lit(-1).cast("decimal(38,0)"))
    rows = rows.withColumn("_cs", F.struct(cs.alias("n"), F.col("change_sequence").alias("t")))
    rows = rows.withColumn("_hour", F.date_trunc("hour", "kafka_ts"))
    row = ["tag", "row_key"]
    # Greatest change of each row per arrival hour (map-side combined), then the
    # greatest over all earlier hours; only one hour of one row is ever ordered
    # in a single task, however many changes the row has overall.
    per_hour = rows.groupBy(*row, "_hour").agg(F.max("_cs").alias("_hmax"))
    earlier_hours = Window.partitionBy(*row).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_hour.withColumn("_prior", F.max("_hmax").over(earlier_hours)).drop("_hmax")
    earlier_in_hour = (
        Window.partitionBy(*row, "_hour")
        .orderBy("kafka_ts", *DELIVERY_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = rows.withColumn("_within", F.max("_cs").over(earlier_in_hour)).join(prior, [*row, "_hour"])
    seen = seen.withColumn("_max", F.greatest("_prior", "_within"))
    return seen.where(F.col("_max.n") > F.col("_cs.n")).select(
        *DELIVERY_ID, "tag", "row_key", "change_sequence", F.col("_max.t").alias("overtaken_by")
    )


def late_header_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders whose child rows arrived before their header."""
    ctx = FeedContext(spark, data_dir)
    acc = ctx.accepted().select("tag", F.col("data").getItem("EBELN").alias("EBELN"), "kafka_ts")
    firsts = acc.groupBy("EBELN").agg(
        F.min(F.when(F.col("tag") == "EKKO", F.col("kafka_ts"))).alias("header_ts"),
        F.min(F.when(F.col("tag") != "EKKO", F.col("kafka_ts"))).alias("first_child_ts"),
    )
    stored = ctx.snapshot("EKKO").select("EBELN").distinct()
    late = firsts.where(F.col("first_child_ts") < F.col("header_ts")).join(stored, "EBELN", "left_anti")
    gap = F.expr("timestampdiff(MICROSECOND, first_child_ts, header_ts)") / F.lit(1_000_000.0)
    return late.select("EBELN", "first_child_ts", "header_ts", gap.cast("double").alias("gap_seconds"))



# Reference SQL (DuckDB) for the English lookup rows; tests compare it.
ENGLISH_LOOKUP_ROWS_SQL = """
    SELECT 'confirm_key_texts' AS lookup, MANDT, BSTAE AS code, BSBEZ AS text
    FROM confirm_key_texts WHERE SPRAS = 'E'
    UNION ALL
    SELECT 'ship_instr_texts', MANDT, EVERS, EVTXT FROM ship_instr_texts WHERE SPRAS = 'E'
"""

def current_mirror_sql(spec, snapshot_table: str) -> str:
    """DuckDB SQL of a current mirror: snapshot plus accepted changes, last in change order."""
    names = spec.names
    raw = {n: f"json_extract_string(value, '$.message.data.{n}')" for n in names}
    image = ", ".join(f"{raw[n]} AS r_{n}" for n in names)
    typed = ", ".join(f'{duckdb_typed_value_sql(f"r_{n}", k)} AS "{n}"' for n, k in spec.fields)
    keys_ok = " AND ".join(f"r_{k} IS NOT NULL" for k in spec.key)
    no_bad = " AND ".join(
        [f"NOT (\"{n}\" IS NULL AND trim(r_{n}) <> '')" for n, k in spec.fields if k not in ("S", "H")] or ["true"]
    )
    cols = ", ".join(f'"{n}"' for n in names)
    key = ", ".join(f'"{k}"' for k in spec.key)
    return (
        "WITH valid AS (SELECT DISTINCT kafka_partition, kafka_offset, CASE WHEN json_valid(value) THEN value END "
        "AS value FROM po_change_feed), "
        f"img AS (SELECT kafka_partition, kafka_offset, {image}, "
        "json_extract_string(value, '$.message.headers.changeSequence') AS cs FROM valid "
        f"WHERE json_type(value, '$.message.data') = 'OBJECT' "
        f"AND json_extract_string(value, '$.message.data.Table') = '{spec.tag}'), "
        f"typed AS (SELECT *, {typed} FROM img), "
        f"versions AS (SELECT {cols}, 1 AS src, COALESCE(CASE WHEN regexp_full_match(cs, '[0-9]{{1,38}}') "
        f"THEN CAST(cs AS DECIMAL(38,0)) END, -1) AS csn, kafka_partition AS p, kafka_offset AS o FROM typed "
        f"WHERE {keys_ok} AND {no_bad} "
        f"UNION ALL SELECT {cols}, 0, -1, -1, -1 FROM {snapshot_table}) "
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        "ORDER BY src DESC, csn DESC, p DESC, o DESC) AS rn FROM versions) WHERE rn = 1"
    )


# Reference SQL (DuckDB) of the five current mirrors; tests compare them.
CURRENT_HEADER_MIRROR_SQL = current_mirror_sql(PURCHASING["EKKO"], "po_header_base")
CURRENT_ITEM_MIRROR_SQL = current_mirror_sql(PURCHASING["EKPO"], "po_item_base")
CURRENT_SCHEDULE_MIRROR_SQL = current_mirror_sql(PURCHASING["EKET"], "po_schedule_base")
CURRENT_SHIPPING_MIRROR_SQL = current_mirror_sql(PURCHASING["EKPV"], "po_shipping_base")
CURRENT_HISTORY_MIRROR_SQL = current_mirror_sql(PURCHASING["EKBE"], "po_history_base")


def with_mirrors(body: str) -> str:
    """A DuckDB query over the five current mirrors bound as ekko, ekpo, eket, ekpv, ekbe."""
    ctes = ", ".join(
        f"{name} AS ({sql})"
        for name, sql in (
            ("ekko", CURRENT_HEADER_MIRROR_SQL),
            ("ekpo", CURRENT_ITEM_MIRROR_SQL),
            ("eket", CURRENT_SCHEDULE_MIRROR_SQL),
            ("ekpv", CURRENT_SHIPPING_MIRROR_SQL),
            ("ekbe", CURRENT_HISTORY_MIRROR_SQL),
        )
    )
    return f"WITH {ctes} {body}"


# Reference SQL (DuckDB) of the mirror filters and joins; tests compare them.
TRANSFER_HEADERS_SQL = with_mirrors(
    "SELECT MANDT, EBELN, BSART, LOEKZ, AEDAT, RESWK FROM ekko WHERE BSART IN ('UB', 'STO')"
)
QUALIFYING_DELIVERIES_SQL = with_mirrors(
    "SELECT MANDT, EBELN, EBELP, ZEKKN, VGABE, GJAHR, BELNR, BUZEI, MENGE FROM ekbe "
    "WHERE BEWTP = 'L' AND VGABE = '8' AND MENGE IS NOT NULL AND MENGE <> 0"
)
SCHEDULE_ITEM_PAIRS_SQL = with_mirrors(
    "SELECT s.MANDT AS SCHED_MANDT, s.EBELN, s.EBELP, s.ETENR, s.EINDT, s.MENGE AS SCHED_QTY, "
    "i.MANDT AS ITEM_MANDT, i.MENGE AS ITEM_QTY, i.NETPR FROM eket s JOIN ekpo i USING (EBELN, EBELP)"
)
ITEM_TRANSFER_HEADER_SQL = with_mirrors(
    "SELECT i.MANDT AS ITEM_MANDT, i.EBELN, i.EBELP, i.WERKS, h.MANDT AS HEADER_MANDT, h.BSART, h.RESWK, h.LIFNR "
    "FROM ekpo i JOIN ekko h USING (EBELN) WHERE h.BSART IN ('UB', 'STO')"
)
ITEM_SHIPPING_SQL = with_mirrors(
    "SELECT i.MANDT, i.EBELN, i.EBELP, s.MANDT AS SHIP_MANDT, s.LPRIO, s.VSBED "
    "FROM ekpo i LEFT JOIN ekpv s ON s.EBELN = i.EBELN AND s.EBELP = i.EBELP"
)
ITEM_CONFIRMATION_TEXT_SQL = with_mirrors(
    "SELECT i.MANDT, i.EBELN, i.EBELP, i.BSTAE, t.MANDT AS TEXT_MANDT, t.BSBEZ FROM ekpo i "
    "LEFT JOIN confirm_key_texts t ON t.BSTAE = i.BSTAE AND t.SPRAS = 'E'"
)
ITEM_SHIPPING_TEXT_SQL = with_mirrors(
    "SELECT i.MANDT, i.EBELN, i.EBELP, i.EVERS, t.MANDT AS TEXT_MANDT, t.EVTXT FROM ekpo i "
    "LEFT JOIN ship_instr_texts t ON t.EVERS = i.EVERS AND t.SPRAS = 'E'"
)
ITEM_DELIVERIES_SQL = with_mirrors(
    "SELECT i.MANDT AS ITEM_MANDT, i.EBELN, i.EBELP, h.MANDT AS HIST_MANDT, h.ZEKKN, h.GJAHR, h.BELNR, h.BUZEI, "
    "h.MENGE FROM ekpo i JOIN ekbe h USING (EBELN, EBELP) "
    "WHERE h.BEWTP = 'L' AND h.VGABE = '8' AND h.MENGE IS NOT NULL AND h.MENGE <> 0"
)
ORPHAN_CHILD_ROWS_SQL = with_mirrors(
    "SELECT * FROM ("
    "SELECT 'EKPO' AS \"table\", concat_ws('+', MANDT, EBELN, EBELP) AS row_key, EBELN FROM ekpo UNION ALL "
    "SELECT 'EKET', concat_ws('+', MANDT, EBELN, EBELP, ETENR), EBELN FROM eket UNION ALL "
    "SELECT 'EKPV', concat_ws('+', MANDT, EBELN, EBELP), EBELN FROM ekpv UNION ALL "
    "SELECT 'EKBE', concat_ws('+', MANDT, EBELN, EBELP, ZEKKN, VGABE, GJAHR, BELNR, BUZEI), EBELN FROM ekbe"
    ") c WHERE EBELN NOT IN (SELECT EBELN FROM ekko)"
)
UNMATCHED_LOOKUP_CODES_SQL = with_mirrors(
    "SELECT 'confirm_key_texts' AS lookup, BSTAE AS code, count(*) AS items FROM ekpo WHERE BSTAE IS NOT NULL "
    "AND BSTAE NOT IN (SELECT BSTAE FROM confirm_key_texts WHERE SPRAS = 'E') GROUP BY BSTAE UNION ALL "
    "SELECT 'ship_instr_texts', EVERS, count(*) FROM ekpo WHERE EVERS IS NOT NULL "
    "AND EVERS NOT IN (SELECT EVERS FROM ship_instr_texts WHERE SPRAS = 'E') GROUP BY EVERS"
)
CLIENT_MISMATCH_SQL = with_mirrors(
    "SELECT EBELN, header_clients, item_clients FROM "
    "(SELECT EBELN, list_sort(list(DISTINCT MANDT)) AS header_clients FROM ekko GROUP BY EBELN) h "
    "JOIN (SELECT EBELN, list_sort(list(DISTINCT MANDT)) AS item_clients FROM ekpo GROUP BY EBELN) i USING (EBELN) "
    "WHERE len(list_distinct(list_concat(header_clients, item_clients))) > 1"
)
