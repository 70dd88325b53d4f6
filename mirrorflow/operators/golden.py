"""The golden record: a denormalised row per stock-transfer delivery.

Each schedule line pairs with its item, the item's stock-transfer header (order
type UB or STO), and each qualifying delivery of the item (history with BEWTP
'L', VGABE '8' and a quantity that is neither null nor zero). Shipping data and
the English lookup texts are optional. Joins ignore the client (MANDT), and
rows that come out identical count once.

Plan shape: every filter is applied before its join, every input is projected
to the columns the record uses, and inputs that can repeat a projected row
(history lines of one delivery, rows under several clients) are made distinct
before joining, on narrow rows. The two lookups are fixed code tables;
they and the filtered header table are left to the planner's size-checked
broadcast (file statistics and adaptive execution), never forced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorflow.functions.values import rounded_line_amount, unit_price
from mirrorflow.operators.mirror import restrict_to_orders

# Mirror fields the golden record reads, per table.
GOLDEN_INPUTS = {
    "EKKO": ["EBELN", "BSART", "LOEKZ", "AEDAT", "ERNAM", "LIFNR", "WAERS", "BEDAT", "RESWK"],
    "EKPO": ["EBELN", "EBELP", "LOEKZ", "AEDAT", "MATNR", "WERKS", "LGORT", "MENGE", "MEINS", "BPRME",
             "NETPR", "ELIKZ", "PSTYP", "EVERS", "BSTAE", "EGLKZ", "KZTLF"],
    "EKET": ["EBELN", "EBELP", "ETENR", "EINDT", "MENGE", "WEMNG", "UZEIT"],
    "EKPV": ["EBELN", "EBELP", "LPRIO", "VSBED"],
    "EKBE": ["EBELN", "EBELP", "BELNR", "BEWTP", "VGABE", "MENGE"],
}

TRANSFER_ORDER_TYPES = ("UB", "STO")  # order types that mark a stock transfer
LOOKUP_LANGUAGE = "E"  # language of the texts the golden record carries
DELIVERY_BEWTP = "L"  # history category: delivery
DELIVERY_VGABE = "8"  # transaction type of the qualifying deliveries

GOLDEN_KEY = ["PO_DOC", "PO_DOC_ITEM_NUM", "DELV_DOC", "PO_LINE_SCHED_LINE_ITEM"]

GOLDEN_COLUMNS = [
    "PO_DOC", "PO_DOC_ITEM_NUM", "DELV_DOC", "PO_LINE_DELETE_IND", "PO_LINE_MOD_DATE", "MTRL",
    "RECV_PLANT", "STO_LINE_STOR_LOC", "PO_LINE_QTY", "PO_LINE_QTY_UOM",
    "PO_LINE_NET_PRICE_AMT_UOM", "PO_LINE_NET_PRICE_AMT", "PO_LINE_COMPLETE_IND", "PO_LINE_CAT",
    "DELV_DOC_SHIP_INSTRUCTIONS", "STO_SHIP_INSTRN", "CONFIRMATION_CONTROL_KEY", "STO_SHIP_DESCR",
    "STO_LINE_FINAL_DELV_IND", "STO_LINE_PART_DELV_IND", "PO_LINE_SCHED_LINE_ITEM",
    "PO_LINE_SCHED_DELV_DATE", "PO_LINE_SCHED_QTY", "PO_LINE_SCHED_DELV_QTY",
    "PO_LINE_SCHED_DELV_TIME", "STO_LINE_DELV_PRIORITY", "STO_LINE_SHIP_CONDITION", "PO_TYPE",
    "PO_DELETE_IND", "PO_CREATE_DATE", "PO_CREATE_USERID", "VEND_NAME1", "PO_CRN", "PO_DOC_DATE",
    "SHIP_PLANT", "NET_PRICE_UNIT_AMT", "STO_LINE_SCHED_LINE_NET_PRICE_AMT",
]


def transfer_headers(ekko: DataFrame) -> DataFrame:
    """Headers whose order type is exactly UB or STO."""
    return ekko.where(F.col("BSART").isin(*TRANSFER_ORDER_TYPES))


def english_texts(lookup: DataFrame, code: str, text: str) -> DataFrame:
    """Lookup rows in language exactly 'E' (a lower-case 'e' does not count)."""
    return lookup.where(F.col("SPRAS") == LOOKUP_LANGUAGE).select(code, text)


def is_delivery() -> Column:
    """Whether a history row counts as a delivery; negative quantities do, unknown ones do not."""
    return (F.col("BEWTP") == DELIVERY_BEWTP) & (F.col("VGABE") == DELIVERY_VGABE) & (F.col("MENGE") != 0)


def qualifying_deliveries(ekbe: DataFrame) -> DataFrame:
    """History rows that count as deliveries."""
    return ekbe.where(is_delivery())


def _different(rows: DataFrame, *key: str) -> DataFrame:
    """The distinct rows of a table with few rows a key, shuffled by ``key`` alone, as a join on it needs."""
    rest = [c for c in rows.columns if c not in key]
    sets = rows.groupBy(*key).agg(F.collect_set(F.struct(*rest)).alias("_rows"))
    return sets.select(*key, F.explode("_rows").alias("_row")).select(*key, "_row.*")


def golden_rows(
    ekko: DataFrame,
    ekpo: DataFrame,
    eket: DataFrame,
    ekpv: DataFrame,
    ekbe: DataFrame,
    confirm_texts: DataFrame,
    ship_texts: DataFrame,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Golden rows over current mirrors, optionally for a set of orders only.

    ``orders`` is a DataFrame of EBELN values; it is semi-joined to every mirror
    before the join, because a semi-join is pushed into one join side only.

    Headers join the items while these are still one narrow row each. All that
    multiplies rows joins by order and item, so an order with very many schedule
    lines and deliveries spreads over as many tasks as it has items.
    """
    item = restrict_to_orders(ekpo, orders).select(*GOLDEN_INPUTS["EKPO"])
    header = transfer_headers(restrict_to_orders(ekko, orders)).select(
        "EBELN", "BSART", F.col("LOEKZ").alias("H_LOEKZ"), F.col("AEDAT").alias("H_AEDAT"),
        "ERNAM", "LIFNR", "WAERS", "BEDAT", "RESWK",
    )
    sched = restrict_to_orders(eket, orders).select(
        "EBELN", "EBELP", "ETENR", "EINDT", F.col("MENGE").alias("S_MENGE"), "WEMNG", "UZEIT",
    )
    deliveries = qualifying_deliveries(restrict_to_orders(ekbe, orders)).select("EBELN", "EBELP", "BELNR")
    shipping = restrict_to_orders(ekpv, orders).select("EBELN", "EBELP", "LPRIO", "VSBED")
    confirm = english_texts(confirm_texts, "BSTAE", "BSBEZ").distinct()
    ship = english_texts(ship_texts, "EVERS", "EVTXT").distinct()

    # Rows that differ in their client only are the same here. Once the inputs are free of
    # them, so is the result.
    key = ["EBELN", "EBELP"]
    ordered = _different(item.join(header, "EBELN"), *key)
    joined = (
        ordered.join(deliveries.distinct(), key)
        .join(sched.distinct(), key)
        .join(_different(shipping, *key), key, "left")
        .join(confirm, "BSTAE", "left")
        .join(ship, "EVERS", "left")
    )
    return golden_projection(joined)


def golden_projection(joined: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The 37 golden columns, in order, from a joined row of item, schedule line,
    delivery, header, shipping and lookup columns (schedule quantity as S_MENGE,
    header deletion flag and date as H_LOEKZ and H_AEDAT).
    """
    carry = list(carry or [])
    return joined.select(
        *carry,
        F.col("EBELN").alias("PO_DOC"),
        F.col("EBELP").alias("PO_DOC_ITEM_NUM"),
        F.col("BELNR").alias("DELV_DOC"),
        F.col("LOEKZ").alias("PO_LINE_DELETE_IND"),
        F.col("AEDAT").alias("PO_LINE_MOD_DATE"),
        F.col("MATNR").alias("MTRL"),
        F.col("WERKS").alias("RECV_PLANT"),
        F.col("LGORT").alias("STO_LINE_STOR_LOC"),
        F.col("MENGE").alias("PO_LINE_QTY"),
        F.col("MEINS").alias("PO_LINE_QTY_UOM"),
        F.col("BPRME").alias("PO_LINE_NET_PRICE_AMT_UOM"),
        F.col("NETPR").alias("PO_LINE_NET_PRICE_AMT"),
        F.col("ELIKZ").alias("PO_LINE_COMPLETE_IND"),
        F.col("PSTYP").alias("PO_LINE_CAT"),
        F.col("EVERS").alias("DELV_DOC_SHIP_INSTRUCTIONS"),
        F.col("EVTXT").alias("STO_SHIP_INSTRN"),
        F.col("BSTAE").alias("CONFIRMATION_CONTROL_KEY"),
        F.col("BSBEZ").alias("STO_SHIP_DESCR"),
        F.col("EGLKZ").alias("STO_LINE_FINAL_DELV_IND"),
        F.col("KZTLF").alias("STO_LINE_PART_DELV_IND"),
        F.col("ETENR").alias("PO_LINE_SCHED_LINE_ITEM"),
        F.col("EINDT").alias("PO_LINE_SCHED_DELV_DATE"),
        F.col("S_MENGE").alias("PO_LINE_SCHED_QTY"),
        F.col("WEMNG").alias("PO_LINE_SCHED_DELV_QTY"),
        F.col("UZEIT").alias("PO_LINE_SCHED_DELV_TIME"),
        F.col("LPRIO").alias("STO_LINE_DELV_PRIORITY"),
        F.col("VSBED").alias("STO_LINE_SHIP_CONDITION"),
        F.col("BSART").alias("PO_TYPE"),
        F.col("H_LOEKZ").alias("PO_DELETE_IND"),
        F.col("H_AEDAT").alias("PO_CREATE_DATE"),
        F.col("ERNAM").alias("PO_CREATE_USERID"),
        F.col("LIFNR").alias("VEND_NAME1"),
        F.col("WAERS").alias("PO_CRN"),
        F.col("BEDAT").alias("PO_DOC_DATE"),
        F.col("RESWK").alias("SHIP_PLANT"),
        unit_price(F.col("MENGE"), F.col("NETPR")).alias("NET_PRICE_UNIT_AMT"),
        rounded_line_amount(F.col("MENGE"), F.col("NETPR")).alias("STO_LINE_SCHED_LINE_NET_PRICE_AMT"),
    )
