"""Builds small data folders for tests: a landed topic, snapshots and lookups.

Every value here is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from mirrorflow.specs import CONFIRM_TEXTS, FEED_SCHEMA, FEED_TABLE, PURCHASING, SHIP_TEXTS, SNAPSHOT_TABLES

T0 = datetime(2026, 3, 2, 0, 0, 0)


def header(ebeln="4500000001", bsart="UB", **kw):
    d = {"MANDT": "100", "EBELN": ebeln, "BSART": bsart, "LOEKZ": " ", "AEDAT": "2026-03-01", "ERNAM": "USER1",
         "LIFNR": "0000001000", "WAERS": "EUR", "BEDAT": "2026-03-01", "RESWK": "P100", "Table": "EKKO"}
    d.update(kw)
    return d


def item(ebeln="4500000001", ebelp="00010", menge="4.000", netpr="10.00", **kw):
    d = {"MANDT": "100", "EBELN": ebeln, "EBELP": ebelp, "LOEKZ": " ", "AEDAT": "2026-03-01", "MATNR": "MAT1",
         "WERKS": "W100", "LGORT": "0001", "MENGE": menge, "MEINS": "EA", "BPRME": "EA", "NETPR": netpr,
         "ELIKZ": " ", "PSTYP": "7", "EVERS": "01", "BSTAE": "Z001", "EGLKZ": " ", "KZTLF": " ", "PEINH": "1",
         "ANZSN": 0, "Table": "EKPO"}
    d.update(kw)
    return d


def sched(ebeln="4500000001", ebelp="00010", etenr="0001", **kw):
    d = {"MANDT": "100", "EBELN": ebeln, "EBELP": ebelp, "ETENR": etenr, "EINDT": "2026-03-10", "MENGE": "4.000",
         "WEMNG": "0.000", "UZEIT": "00:00:00", "Table": "EKET"}
    d.update(kw)
    return d


def hist(ebeln="4500000001", ebelp="00010", belnr="5000000001", buzei="0001", menge="4.000", **kw):
    d = {"MANDT": "100", "EBELN": ebeln, "EBELP": ebelp, "ZEKKN": "00", "VGABE": "8", "GJAHR": "2026",
         "BELNR": belnr, "BUZEI": buzei, "BEWTP": "L", "MENGE": menge, "Table": "EKBE"}
    d.update(kw)
    return d


def shipping(ebeln="4500000001", ebelp="00010", **kw):
    d = {"MANDT": "100", "EBELN": ebeln, "EBELP": ebelp, "LPRIO": "02", "VSBED": "01", "Table": "EKPV"}
    d.update(kw)
    return d


def envelope(data, op="INSERT", cs="1", before=None) -> str:
    return json.dumps({
        "magic": "atMSG", "type": "DT", "headers": None, "messageSchemaId": None, "messageSchema": None,
        "message": {"data": data, "beforeData": before, "headers": {
            "operation": op, "changeSequence": None if cs is None else str(cs).rjust(35, "0"),
            "timestamp": "2026-03-02T00:00:00.000", "streamPosition": "x", "transactionId": "t1"}},
    })


def feed_rows(messages: list) -> list[tuple]:
    """(seconds after T0, value text[, offset[, message key]]) -> landed rows in partition 0."""
    rows = []
    for i, m in enumerate(messages):
        secs, value = m[0], m[1]
        offset = m[2] if len(m) > 2 else i
        rows.append(("topic", 0, offset, T0 + timedelta(seconds=secs), m[3] if len(m) > 3 else None, value))
    return rows


def write_folder(spark: SparkSession, folder: str, messages: list, snapshots: dict | None = None,
                 confirm: list | None = None, ship: list | None = None) -> str:
    spark.createDataFrame(feed_rows(messages), FEED_SCHEMA).write.parquet(f"{folder}/{FEED_TABLE}.parquet")
    snapshots = snapshots or {}
    for tag, spec in PURCHASING.items():
        rows = [typed_row(spec, r) for r in snapshots.get(tag, [])]
        spark.createDataFrame(rows, spec.schema).write.parquet(f"{folder}/{SNAPSHOT_TABLES[tag]}.parquet")
    confirm = confirm if confirm is not None else [("100", "E", "Z001", "Confirm text E"), ("100", "D", "Z001", "Text D")]
    ship = ship if ship is not None else [("100", "E", "01", "Ship text E"), ("100", "D", "01", "Versand")]
    spark.createDataFrame(confirm, "MANDT string, SPRAS string, BSTAE string, BSBEZ string").write.parquet(
        f"{folder}/{CONFIRM_TEXTS}.parquet")
    spark.createDataFrame(ship, "MANDT string, SPRAS string, EVERS string, EVTXT string").write.parquet(
        f"{folder}/{SHIP_TEXTS}.parquet")
    return folder


def typed_row(spec, d: dict) -> tuple:
    from datetime import date
    from decimal import Decimal

    out = []
    for name, kind in spec.fields:
        v = d.get(name)
        if v is None:
            out.append(None)
        elif kind == "D":
            out.append(date.fromisoformat(v))
        elif kind in ("Q", "A", "P", "R", "T"):
            out.append(Decimal(v))
        elif kind == "I":
            out.append(int(v))
        elif kind == "X":
            out.append(datetime.fromisoformat(v))
        else:
            out.append(v)
    return tuple(out)
