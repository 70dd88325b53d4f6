"""Table specs for the purchasing change feed.

A table spec names a routing tag, the configured field list (in order, with
the kind of value each field holds) and the key fields. Every operator in the
package takes specs as arguments; the five purchasing tables below are one
configuration of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Value kinds of configured fields and the Spark type each one is stored as.
# S text, H time of day kept as text, D date, Q quantity, A amount, P net price,
# R exchange rate, T tolerance, I integer, X commit timestamp without zone.
KIND_TYPES: dict[str, T.DataType] = {
    "S": T.StringType(),
    "H": T.StringType(),
    "D": T.DateType(),
    "Q": T.DecimalType(13, 3),
    "A": T.DecimalType(13, 2),
    "P": T.DecimalType(11, 2),
    "R": T.DecimalType(9, 5),
    "T": T.DecimalType(3, 1),
    "I": T.IntegerType(),
    "X": T.TimestampNTZType(),
}

TEXT_KINDS = frozenset({"S", "H"})
DECIMAL_KINDS = frozenset({"Q", "A", "P", "R", "T"})


@dataclass(frozen=True)
class TableSpec:
    """One mirrored table: its tag in the feed, its fields and its key."""

    tag: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    description: str = ""

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    def kind(self, name: str) -> str:
        return dict(self.fields)[name]

    @property
    def typed_fields(self) -> list[tuple[str, str]]:
        return [(n, k) for n, k in self.fields if k not in TEXT_KINDS]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, KIND_TYPES[k], True) for n, k in self.fields])

    @property
    def date_fields(self) -> list[str]:
        return [n for n, k in self.fields if k == "D"]


def _fields(spec: str) -> tuple[tuple[str, str], ...]:
    """Parse 'NAME:KIND NAME:KIND ...' into (name, kind) pairs, order kept."""
    out = []
    for token in spec.split():
        name, kind = token.split(":")
        assert kind in KIND_TYPES, kind
        out.append((name, kind))
    return tuple(out)


# Configured field lists of the five mirrored purchasing tables, in feed order,
# with each field's value kind. These must match the replicated source tables.
EKKO = TableSpec(
    tag="EKKO",
    description="purchase order header",
    key=("MANDT", "EBELN"),
    fields=_fields(
        "MANDT:S EBELN:S BUKRS:S BSTYP:S BSART:S LOEKZ:S STATU:S AEDAT:D ERNAM:S LIFNR:S "
        "SPRAS:S ZTERM:S EKORG:S EKGRP:S WAERS:S WKURS:R BEDAT:D KDATB:D KDATE:D RESWK:S "
        "INCO1:S INCO2:S KTWRT:A ATT_Rep_Time:X Table:S"
    ),
)

EKPO = TableSpec(
    tag="EKPO",
    description="purchase order item",
    key=("MANDT", "EBELN", "EBELP"),
    fields=_fields(
        "MANDT:S EBELN:S EBELP:S LOEKZ:S STATU:S AEDAT:D TXZ01:S MATNR:S BUKRS:S WERKS:S "
        "LGORT:S MATKL:S MENGE:Q MEINS:S BPRME:S NETPR:P PEINH:S NETWR:A BRTWR:A ELIKZ:S "
        "EREKZ:S PSTYP:S KNTTP:S EVERS:S BSTAE:S EGLKZ:S KZTLF:S UEBTO:T UNTTO:T ANZSN:I "
        "DRUHR:H ATT_Rep_Time:X Table:S"
    ),
)

EKET = TableSpec(
    tag="EKET",
    description="item schedule line",
    key=("MANDT", "EBELN", "EBELP", "ETENR"),
    fields=_fields(
        "MANDT:S EBELN:S EBELP:S ETENR:S EINDT:D SLFDT:D LPEIN:S MENGE:Q AMENG:Q WEMNG:Q "
        "WAMNG:Q GLMNG:Q UZEIT:H BEDAT:D ESTKZ:S MAHNZ:S CHARG:S ANZSN:I ATT_Rep_Time:X Table:S"
    ),
)

# The shipping list alone omits Table, although its messages carry the tag.
EKPV = TableSpec(
    tag="EKPV",
    description="item shipping data",
    key=("MANDT", "EBELN", "EBELP"),
    fields=_fields(
        "MANDT:S EBELN:S EBELP:S VSBED:S LADGR:S TRAGR:S VSTEL:S ROUTE:S LPRIO:S KUNNR:S "
        "VKORG:S VTWEG:S SPART:S SPRAS:S PLIFZ:S LEDAT:S ATT_Rep_Time:X"
    ),
)

EKBE = TableSpec(
    tag="EKBE",
    description="item history",
    key=("MANDT", "EBELN", "EBELP", "ZEKKN", "VGABE", "GJAHR", "BELNR", "BUZEI"),
    fields=_fields(
        "MANDT:S EBELN:S EBELP:S ZEKKN:S VGABE:S GJAHR:S BELNR:S BUZEI:S BEWTP:S BWART:S "
        "BUDAT:D MENGE:Q BPMNG:Q DMBTR:A WRBTR:A WAERS:S SHKZG:S XBLNR:S CPUDT:D CPUTM:H "
        "ERNAM:S WERKS:S MATNR:S ELIKZ:S ATT_Rep_Time:X Table:S"
    ),
)

PURCHASING: dict[str, TableSpec] = {s.tag: s for s in (EKKO, EKPO, EKET, EKPV, EKBE)}

# Stored snapshot table of each mirror, and the two fixed text lookups.
SNAPSHOT_TABLES = {
    "EKKO": "po_header_base",
    "EKPO": "po_item_base",
    "EKET": "po_schedule_base",
    "EKPV": "po_shipping_base",
    "EKBE": "po_history_base",
}
FEED_TABLE = "po_change_feed"
CONFIRM_TEXTS = "confirm_key_texts"
SHIP_TEXTS = "ship_instr_texts"

# The order number: present in every mirror key, and the key of golden refreshes.
ORDER_FIELD = "EBELN"

# Columns of the landed topic.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The change envelope. The after-image and before-image are read as string maps
# so that any table's fields fit one schema and text order is kept.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("magic", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
                    T.StructField("beforeData", T.MapType(T.StringType(), T.StringType())),
                    T.StructField(
                        "headers",
                        T.StructType(
                            [
                                T.StructField("operation", T.StringType()),
                                T.StructField("changeSequence", T.StringType()),
                                T.StructField("timestamp", T.StringType()),
                                T.StructField("streamPosition", T.StringType()),
                                T.StructField("transactionId", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Reasons a delivery is set aside, in the order they are checked.
REASONS = ("malformed_json", "missing_table", "unknown_table", "null_key", "bad_value")
