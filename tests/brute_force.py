"""Brute-force replays used as test oracles: one window at a time, in pandas.

These mirror the definitions directly (apply every delivery of a window in
arrival order, keep the greatest change order per key, recompute the golden
rows of the changed orders, write them by key) and are only meant for the
small test folders.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mirrorflow.functions.decode import accepted_changes, parse_envelope
from mirrorflow.operators.golden import GOLDEN_COLUMNS
from mirrorflow.sources.tables import read_confirm_texts, read_feed, read_ship_texts, read_snapshot
from mirrorflow.specs import PURCHASING


def _ord_tuple(o) -> tuple:
    return (o["src"], o["cs"], o["p"], o["o"])


def load_inputs(spark: SparkSession, data_dir: str):
    parsed = parse_envelope(read_feed(spark, data_dir))
    snaps, changes = {}, {}
    for tag, spec in PURCHASING.items():
        snaps[tag] = read_snapshot(spark, data_dir, spec).toPandas()
        ch = accepted_changes(parsed, spec, "kafka_ts").withColumn("_o", F.col("_ord")).toPandas()
        ch["_ordt"] = ch["_o"].map(_ord_tuple)
        changes[tag] = ch
    confirm = read_confirm_texts(spark, data_dir).toPandas()
    ship = read_ship_texts(spark, data_dir).toPandas()
    return snaps, changes, confirm, ship


def _unit_price(qty, price):
    if qty is None or pd.isna(qty):
        return None
    if qty == 0:
        return Decimal(0)
    if price is None or pd.isna(price):
        return None
    return (Decimal(price) / Decimal(qty)).quantize(Decimal("1e-16"), rounding=ROUND_HALF_UP)


def _amount(qty, price):
    if qty is None or pd.isna(qty) or qty == 0 or price is None or pd.isna(price):
        return None
    return Decimal(price).quantize(Decimal("1"), rounding=ROUND_HALF_UP)


def golden_pandas(m: dict[str, pd.DataFrame], confirm: pd.DataFrame, ship: pd.DataFrame) -> pd.DataFrame:
    """The golden record over mirror frames, straight from its definition."""
    po = m["EKPO"][["EBELN", "EBELP", "LOEKZ", "AEDAT", "MATNR", "WERKS", "LGORT", "MENGE", "MEINS", "BPRME",
                    "NETPR", "ELIKZ", "PSTYP", "EVERS", "BSTAE", "EGLKZ", "KZTLF"]]
    et = m["EKET"][["EBELN", "EBELP", "ETENR", "EINDT", "MENGE", "WEMNG", "UZEIT"]].rename(columns={"MENGE": "S_MENGE"})
    ko = m["EKKO"]
    ko = ko[ko["BSART"].isin(["UB", "STO"])][["EBELN", "BSART", "LOEKZ", "AEDAT", "ERNAM", "LIFNR", "WAERS", "BEDAT", "RESWK"]]
    ko = ko.rename(columns={"LOEKZ": "H_LOEKZ", "AEDAT": "H_AEDAT"})
    be = m["EKBE"]
    q = (be["BEWTP"] == "L") & (be["VGABE"] == "8") & be["MENGE"].notna()
    q &= be["MENGE"].map(lambda x: x is not None and not pd.isna(x) and x != 0)
    be = be[q][["EBELN", "EBELP", "BELNR"]].drop_duplicates()
    pv = m["EKPV"][["EBELN", "EBELP", "LPRIO", "VSBED"]]
    c = confirm[confirm["SPRAS"] == "E"][["BSTAE", "BSBEZ"]].drop_duplicates()
    s = ship[ship["SPRAS"] == "E"][["EVERS", "EVTXT"]].drop_duplicates()
    j = et.merge(po, on=["EBELN", "EBELP"]).merge(be, on=["EBELN", "EBELP"]).merge(ko, on="EBELN")
    j = j.merge(pv, on=["EBELN", "EBELP"], how="left")
    j = j.merge(c, on="BSTAE", how="left").merge(s, on="EVERS", how="left")
    out = pd.DataFrame({
        "PO_DOC": j["EBELN"], "PO_DOC_ITEM_NUM": j["EBELP"], "DELV_DOC": j["BELNR"], "PO_LINE_DELETE_IND": j["LOEKZ"],
        "PO_LINE_MOD_DATE": j["AEDAT"], "MTRL": j["MATNR"], "RECV_PLANT": j["WERKS"], "STO_LINE_STOR_LOC": j["LGORT"],
        "PO_LINE_QTY": j["MENGE"], "PO_LINE_QTY_UOM": j["MEINS"], "PO_LINE_NET_PRICE_AMT_UOM": j["BPRME"],
        "PO_LINE_NET_PRICE_AMT": j["NETPR"], "PO_LINE_COMPLETE_IND": j["ELIKZ"], "PO_LINE_CAT": j["PSTYP"],
        "DELV_DOC_SHIP_INSTRUCTIONS": j["EVERS"], "STO_SHIP_INSTRN": j["EVTXT"], "CONFIRMATION_CONTROL_KEY": j["BSTAE"],
        "STO_SHIP_DESCR": j["BSBEZ"], "STO_LINE_FINAL_DELV_IND": j["EGLKZ"], "STO_LINE_PART_DELV_IND": j["KZTLF"],
        "PO_LINE_SCHED_LINE_ITEM": j["ETENR"], "PO_LINE_SCHED_DELV_DATE": j["EINDT"], "PO_LINE_SCHED_QTY": j["S_MENGE"],
        "PO_LINE_SCHED_DELV_QTY": j["WEMNG"], "PO_LINE_SCHED_DELV_TIME": j["UZEIT"], "STO_LINE_DELV_PRIORITY": j["LPRIO"],
        "STO_LINE_SHIP_CONDITION": j["VSBED"], "PO_TYPE": j["BSART"], "PO_DELETE_IND": j["H_LOEKZ"],
        "PO_CREATE_DATE": j["H_AEDAT"], "PO_CREATE_USERID": j["ERNAM"], "VEND_NAME1": j["LIFNR"], "PO_CRN": j["WAERS"],
        "PO_DOC_DATE": j["BEDAT"], "SHIP_PLANT": j["RESWK"],
        "NET_PRICE_UNIT_AMT": [_unit_price(a, b) for a, b in zip(j["MENGE"], j["NETPR"])],
        "STO_LINE_SCHED_LINE_NET_PRICE_AMT": [_amount(a, b) for a, b in zip(j["MENGE"], j["NETPR"])],
    }, columns=GOLDEN_COLUMNS)
    return out.astype(object).where(out.notna(), None).drop_duplicates()


def replay_windows(snaps, changes, confirm, ship, seconds: int = 15, mode: str = "upsert", watch=None) -> pd.DataFrame:
    """The golden table after refreshing every changed order window by window.

    ``watch`` is called after each window with its start, the changed orders, the
    rows computed for them and the golden table.
    """
    state = {}
    for tag, spec in PURCHASING.items():
        d = {}
        for row in snaps[tag][spec.names].itertuples(index=False):
            d[tuple(getattr(row, k) for k in spec.key)] = ((0, -1, -1, -1), row._asdict())
        state[tag] = d
    events = []
    for tag, ch in changes.items():
        for rec in ch.to_dict("records"):
            events.append((rec["kafka_ts"], tag, rec))
    events.sort(key=lambda e: (e[0], e[2]["_ordt"][2], e[2]["_ordt"][3]))

    def frames(orders=None):
        out = {}
        for tag, spec in PURCHASING.items():
            rows = [r for _, r in state[tag].values() if orders is None or r["EBELN"] in orders]
            out[tag] = pd.DataFrame(rows, columns=spec.names)
        return out

    table = golden_pandas(frames(), confirm, ship)
    i = 0
    while i < len(events):
        ts = pd.Timestamp(events[i][0])
        start = ts.floor(f"{seconds}s")
        end = start + pd.Timedelta(seconds=seconds)
        changed = set()
        while i < len(events) and pd.Timestamp(events[i][0]) < end:
            _, tag, rec = events[i]
            spec = PURCHASING[tag]
            key = tuple(rec[k] for k in spec.key)
            cur = state[tag].get(key)
            if cur is None or rec["_ordt"] > cur[0]:
                state[tag][key] = (rec["_ordt"], {n: rec[n] for n in spec.names})
            changed.add(rec["EBELN"])
            i += 1
        new = golden_pandas(frames(changed), confirm, ship)
        if mode == "upsert":
            keys = set(map(tuple, new[["PO_DOC", "PO_DOC_ITEM_NUM", "DELV_DOC", "PO_LINE_SCHED_LINE_ITEM"]].values))
            kk = list(map(tuple, table[["PO_DOC", "PO_DOC_ITEM_NUM", "DELV_DOC", "PO_LINE_SCHED_LINE_ITEM"]].values))
            table = pd.concat([table[[k not in keys for k in kk]], new])
        else:
            table = pd.concat([table[~table["PO_DOC"].isin(changed)], new])
        if watch:
            watch(start, changed, new, table)
    return table.reset_index(drop=True)


def _norm(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    return str(v)


def as_set(df: pd.DataFrame) -> set:
    return {tuple(_norm(v) for v in row) for row in df[GOLDEN_COLUMNS].itertuples(index=False)}
