"""Shared building blocks of the purchasing queries over one data folder.

A ``FeedContext`` reads the landed topic, decodes it once per plan, and derives
the current mirrors and the golden record from it. Everything stays lazy; each
query returns a DataFrame and Catalyst plans the whole thing at once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.functions.decode import accepted_changes, classify, parse_envelope, snapshot_order
from mirrorflow.operators.golden import GOLDEN_INPUTS, golden_rows
from mirrorflow.operators.mirror import current_mirror, upsert
from mirrorflow.sources.tables import (
    read_confirm_texts,
    read_feed,
    read_ship_texts,
    read_snapshot,
)
from mirrorflow.session import write_and_read
from mirrorflow.specs import PURCHASING, TableSpec


class FeedContext:
    """The feed of one data folder, optionally cut at an arrival instant.

    ``before``: keep only deliveries with kafka_ts strictly before this
    timestamp text (``yyyy-MM-dd HH:mm:ss``); the filter reaches the Parquet scan.
    ``order``: keep only images and snapshot rows of this order number.
    ``materialize``: parse and classify the feed once into a work table, for jobs
    that read it in several branches.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        specs: dict[str, TableSpec] | None = None,
        before: str | None = None,
        materialize: bool = False,
        order: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.specs = specs or PURCHASING
        self.before = before
        self.materialize = materialize
        self.order = order
        self._parsed: DataFrame | None = None

    @property
    def raw(self) -> DataFrame:
        """Landed records, copies included."""
        feed = read_feed(self.spark, self.data_dir)
        if self.before is not None:
            feed = feed.where(F.col("kafka_ts") < F.lit(self.before).cast("timestamp_ntz"))
        return feed

    @property
    def parsed(self) -> DataFrame:
        """Landed records with the envelope parsed.

        Mirrors read this, each checking only its own table's fields. With
        ``materialize`` the records are parsed and classified once, written
        without the raw payload and the before-images under the shared work folder, and every later
        use reads that table, so jobs that use the feed in many branches parse
        each message once and carry a short lineage.
        """
        parsed = parse_envelope(self.raw)
        if self.order is not None:
            parsed = parsed.where(F.col("data").getItem("EBELN") == self.order)
        if not self.materialize:
            return parsed
        if self._parsed is None:
            narrow = parsed.drop("value", "topic", "msg_key", "before")
            self._parsed = write_and_read(classify(narrow, self.specs), "decoded_feed", "route")
        return self._parsed

    @property
    def decoded(self) -> DataFrame:
        """Every landed record, parsed and classified (copies included)."""
        return self.parsed if self.materialize else classify(self.parsed, self.specs)

    def accepted(self) -> DataFrame:
        """Accepted landed records (copies included)."""
        return self.decoded.where(F.col("status") == "accepted")

    def snapshot(self, tag: str) -> DataFrame:
        rows = read_snapshot(self.spark, self.data_dir, self.specs[tag])
        return rows if self.order is None else rows.where(F.col("EBELN") == self.order)

    def stored_mirror(self, tag: str, deliveries: DataFrame | None = None) -> DataFrame:
        """Upsert the accepted changes of one table into its stored copy, written and read back, with ``_ord``.

        ``deliveries``: the decoded deliveries to apply, by default the whole feed.
        """
        deliveries = self.parsed if deliveries is None else deliveries
        spec = self.specs[tag]
        stored = self.snapshot(tag).withColumn("_ord", snapshot_order())
        return write_and_read(upsert(stored, accepted_changes(deliveries, spec), spec), f"mirror_{tag}")

    def mirror_with_meta(
        self, tag: str, *extra: str, columns: list[str] | None = None, orders: DataFrame | None = None
    ) -> DataFrame:
        """Current mirror of one table with ``_ord`` and the winner's ``extra`` columns."""
        return current_mirror(self.snapshot(tag), self.parsed, self.specs[tag], *extra, columns=columns, orders=orders)

    def mirror(self, tag: str, columns: list[str] | None = None, orders: DataFrame | None = None) -> DataFrame:
        """Current mirror of one table: typed fields in list order (or only ``columns`` and the key)."""
        return self.mirror_with_meta(tag, columns=columns, orders=orders).drop("_ord")

    @cached_property
    def confirm_texts(self) -> DataFrame:
        return read_confirm_texts(self.spark, self.data_dir)

    @cached_property
    def ship_texts(self) -> DataFrame:
        return read_ship_texts(self.spark, self.data_dir)

    def golden(self, orders: DataFrame | None = None) -> DataFrame:
        """Golden rows over the current mirrors, optionally for some orders only."""
        m = {tag: self.mirror(tag, GOLDEN_INPUTS[tag], orders) for tag in ("EKKO", "EKPO", "EKET", "EKPV", "EKBE")}
        return self.golden_over(m)

    def golden_over(self, mirrors: dict[str, DataFrame], orders: DataFrame | None = None) -> DataFrame:
        """Golden rows over given mirrors and the text lookups, optionally for some orders only."""
        tables = (mirrors[tag] for tag in ("EKKO", "EKPO", "EKET", "EKPV", "EKBE"))
        return golden_rows(*tables, self.confirm_texts, self.ship_texts, orders=orders)

    def snapshot_golden(self) -> DataFrame:
        """Golden rows over the stored snapshots alone (no deliveries)."""
        return self.golden_over({tag: self.snapshot(tag) for tag in self.specs})
