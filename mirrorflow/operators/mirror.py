"""Mirror tables: the current row per key after upserting changes in change order.

An upsert replaces the whole row, so the current mirror is the last version of
each key in change order among its snapshot row and its accepted changes. This
is one aggregation per table: ``max_by`` over the change-order struct, which
Spark pre-aggregates on the map side before the shuffle. A hot key (one order
carrying a large share of all changes) is therefore reduced inside every map
task and never reaches one reducer as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorflow.functions.decode import accepted_changes, snapshot_order
from mirrorflow.specs import TableSpec


def latest_per_key(versions: DataFrame, key: list[str], order_col: str = "_ord") -> DataFrame:
    """Keep the last row per key by ``order_col``; other columns come from that row."""
    payload = [c for c in versions.columns if c not in key and c != order_col]
    agg = versions.groupBy(*key).agg(
        F.max_by(F.struct(*payload, order_col), F.col(order_col)).alias("_win")
    )
    return agg.select(*key, *[F.col(f"_win.{c}").alias(c) for c in payload + [order_col]])


def restrict_to_orders(df: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Semi-join rows to a set of order numbers (column EBELN); all rows if it is None."""
    if orders is None:
        return df
    return df.join(orders.select("EBELN"), "EBELN", "left_semi").select(df.columns)


def upsert(stored: DataFrame, changes: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """A stored mirror after accepted changes, both with ``_ord``.

    The result keeps ``_ord``, so a later upsert can tell newer from older
    changes and applying the same changes again leaves it as it is.
    With ``columns`` only those fields (and the key) are kept.
    """
    columns = [*_fields(spec, columns), "_ord"]
    versions = stored.select(*columns).unionByName(changes.select(*columns))
    return latest_per_key(versions, list(spec.key)).select(*columns)


def mirror_versions(
    snapshot: DataFrame | None,
    decoded: DataFrame,
    spec: TableSpec,
    *extra: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Snapshot rows and accepted typed changes of one table, each with ``_ord``.

    ``extra`` names delivery columns to carry (null on snapshot rows).
    ``columns`` limits the table's fields to those a consumer reads (key fields
    are always kept), so scans and shuffles carry only those.
    """
    names = _fields(spec, columns)
    changes = accepted_changes(decoded, spec, *extra).select(*names, "_ord", *extra)
    if snapshot is None:
        return changes
    snap_extra = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in extra]
    snap = snapshot.select(*names, snapshot_order().alias("_ord"), *snap_extra)
    return snap.unionByName(changes)


def _fields(spec: TableSpec, columns: list[str] | None) -> list[str]:
    if columns is None:
        return spec.names
    wanted = set(columns) | set(spec.key)
    return [n for n in spec.names if n in wanted]


def current_mirror(
    snapshot: DataFrame | None,
    decoded: DataFrame,
    spec: TableSpec,
    *extra: str,
    columns: list[str] | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """The current mirror of one table: one typed row per key, fields in list order.

    Extra delivery columns named in ``extra`` (and ``_ord``) describe the winning
    version; callers drop them for the plain mirror. With ``columns`` only those
    fields (and the key) are kept: the winner of a key depends on change order
    alone, so projecting before picking it gives the same rows, narrower.
    With ``orders`` only the versions of those orders are read and aggregated; the
    order number is part of every key.
    """
    versions = restrict_to_orders(mirror_versions(snapshot, decoded, spec, *extra, columns=columns), orders)
    latest = latest_per_key(versions, list(spec.key))
    return latest.select(*_fields(spec, columns), "_ord", *extra)
