"""Query results over one small feed made up for the tests, with the expected rows written out."""

from datetime import date
from decimal import Decimal

import pytest

from feedmaker import envelope, header, hist, item, sched, shipping, write_folder
from mirrorflow.plans import feed, golden, mirrors

ORDER, QUIET = "4700000010", "4500000002"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    stored = {
        "EKKO": [header(ORDER), header(QUIET)],
        "EKPO": [item(ORDER), item(QUIET)],
        "EKET": [sched(ORDER), sched(QUIET)],
        "EKBE": [hist(ORDER), hist(QUIET)],
    }
    changes = [
        (1, envelope(item(ORDER, menge="8.000"), op="UPDATE", cs="1", before=item(ORDER))),
        (2, envelope(shipping(ORDER), cs="2")),
        (3, envelope(item(QUIET, menge="abc"), cs="3")),
        (7 * 3600, envelope(item(QUIET, menge="0.000"), op="DELETE", cs="4")),
        (7 * 3600 + 5, envelope(item(QUIET, menge="0.000"), op="DELETE", cs="4")),
    ]
    return write_folder(spark, str(tmp_path_factory.mktemp("feed") / "data"), changes, stored)


def _golden(df):
    return sorted((r.PO_DOC, r.PO_LINE_QTY, r.STO_LINE_DELV_PRIORITY) for r in df.collect())


BUSY_ROW, QUIET_ROW = (ORDER, Decimal(8), "02"), (QUIET, Decimal(0), None)


def test_golden_rows_of_one_order(spark, folder):
    assert _golden(golden.golden_for_order(spark, folder)) == [BUSY_ROW]


def test_refresh_covers_only_orders_changed_in_the_interval(spark, folder):
    assert _golden(golden.refresh_changed_orders(spark, folder)) == [BUSY_ROW]


def test_maintained_tables_equal_the_rebuilt_one(spark, folder):
    for query in (golden.golden_record_full_build, golden.golden_upsert_merge,
                  golden.golden_refresh_upsert, golden.golden_refresh_replace):
        assert _golden(query(spark, folder)) == [QUIET_ROW, BUSY_ROW]


def test_zero_quantities_are_reported(spark, folder):
    assert [tuple(r) for r in golden.refresh_failures(spark, folder).collect()] == [(QUIET, "zero_quantity", 1)]


def test_shipping_fields_are_projected_as_text(spark, folder):
    (row,) = feed.project_shipping_fields(spark, folder).collect()
    assert (row.kafka_offset, row.EBELN, row.LPRIO, row.ROUTE) == (1, ORDER, "02", None)


def test_images_are_listed_field_by_field(spark, folder):
    rows = feed.explode_row_image(spark, folder).where("kafka_offset = 1").orderBy("position").collect()
    assert [(r.position, r.field, r.value) for r in rows] == [
        (i, k, v) for i, (k, v) in enumerate(shipping(ORDER).items(), 1)
    ]


def test_fields_are_discovered_with_their_place_and_frequency(spark, folder):
    rows = {(r.tag, r.field): (r.first_position, r.deliveries) for r in feed.discover_table_fields(spark, folder).collect()}
    assert rows[("EKPO", "MANDT")] == (1, 4) and rows[("EKPV", "LPRIO")] == (4, 1)
    assert len(rows) == len(item()) + len(shipping())


def test_deleted_rows_stay_and_are_reported(spark, folder):
    (row,) = mirrors.deleted_rows_report(spark, folder).collect()
    assert (row.table, row.row_key) == ("EKPO", f"100+{QUIET}+00010")


def test_unit_prices_follow_the_current_quantity(spark, folder):
    rows = {r.EBELN: (r.unit_price, r.line_amount) for r in mirrors.item_unit_prices(spark, folder).collect()}
    assert rows == {ORDER: (Decimal("1.25"), Decimal(10)), QUIET: (Decimal(0), None)}


def test_new_and_changed_items_are_told_apart(spark, folder):
    rows = {r.EBELN: (r.change, r.versions_applied) for r in mirrors.item_mirror_delta(spark, folder).collect()}
    assert rows == {ORDER: ("changed", 1), QUIET: ("changed", 2)}


def test_rejects_are_kept_with_their_field(spark, folder):
    (row,) = feed.dead_letter_rows(spark, folder).collect()
    assert (row.kafka_offset, row.source_table, row.reason, row.field) == (2, "EKPO", "bad_value", "MENGE")


def test_orphans_and_sentinel_dates(spark, folder):
    assert mirrors.orphan_child_rows(spark, folder).count() == 0
    rows = {(r.table, r.field): (r.rows, r.nulls) for r in mirrors.sentinel_date_usage(spark, folder).collect()}
    assert rows[("EKPO", "AEDAT")] == (2, 0) and rows[("EKKO", "KDATB")] == (2, 2)


def test_items_are_rebuilt_as_of_an_instant(spark, folder):
    rows = {r.EBELN: (r.MENGE, r.AEDAT) for r in mirrors.items_as_of(spark, folder).collect()}
    assert rows == {ORDER: (Decimal(8), date(2026, 3, 1)), QUIET: (Decimal(0), date(2026, 3, 1))}
