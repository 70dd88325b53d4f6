"""A second reading of rejected deliveries; all rows, damaged ones too, are made up for the tests."""

from __future__ import annotations

from feedmaker import envelope, header, hist, item, sched, write_folder
from mirrorflow.plans import golden, reprocess
from mirrorflow.plans.context import FeedContext
from mirrorflow.specs import PURCHASING

SNAPSHOTS = {"EKKO": [header()], "EKPO": [item()], "EKET": [sched()], "EKBE": [hist()]}


def _feed(quantity, day, no_day, order_tag, unknown):
    untagged = {**header("4500000002"), "Table": order_tag}
    return [
        (0, envelope(item(MENGE=quantity), cs="5")),
        (1, envelope(sched(EINDT=day), cs="1")),
        (2, envelope(sched(EINDT="2026-04-02"), cs="2")),  # later than the repaired line
        (3, envelope(untagged, cs="3"), 3, "EKKO+100+4500000002"),
        (4, envelope(item("4500000002", AEDAT=no_day), cs="4")),
        (5, envelope(sched("4500000002"), cs="4")),
        (6, envelope(hist("4500000002"), cs="4")),
        (7, unknown, 7, "EKPO+100+4500000001+00010"),
        (8, envelope(item(ebelp="00020", MENGE="abc"), cs="6")),
        (9, envelope(sched(etenr="0002", EINDT="20260230"), cs="6")),
        (10, envelope({**item(), "Table": " EKPO"}, cs="7"), 10, "EKPO+100+4500000001+00010"),
        (11, envelope(item(MENGE=quantity), cs="5")),  # the first message once more
    ]


def _rows(table):
    return sorted(map(str, table.collect()))


def test_repaired_deliveries_reach_mirrors_and_golden_table(spark, tmp_path):
    damaged = write_folder(spark, str(tmp_path / "damaged"), _feed("1.234,500", "20260401", "00000000", None, "{broken"), SNAPSHOTS)
    clean = write_folder(spark, str(tmp_path / "clean"), _feed("1234.500", "2026-04-01", None, "EKKO", "{broken"), SNAPSHOTS)
    ctx = FeedContext(spark, damaged)
    found = reprocess.reprocess(ctx)
    assert {r.kafka_offset: tuple(r)[2:] for r in found.report.collect()} == {
        0: ("bad_value", "EKPO", "100+4500000001+00010", "superseded"),
        1: ("bad_value", "EKET", "100+4500000001+00010+0001", "superseded"),
        3: ("missing_table", "EKKO", "100+4500000002", "current"),
        4: ("bad_value", "EKPO", "100+4500000002+00010", "current"),
        7: ("malformed_json", None, None, "rejected"),
        8: ("bad_value", None, None, "rejected"),
        9: ("bad_value", None, None, "rejected"),
        10: ("unknown_table", None, None, "rejected"),
        11: ("bad_value", "EKPO", "100+4500000001+00010", "current"),
    }
    assert {r.kafka_offset for r in found.dead_letters.collect()} == {7, 8, 9, 10}
    want = FeedContext(spark, clean)
    mirrors = {tag: _rows(m.rows().select(*PURCHASING[tag].names)) for tag, m in found.mirrors.items()}
    assert mirrors == {tag: _rows(want.mirror(tag)) for tag in PURCHASING}
    assert _rows(found.golden) == _rows(golden.golden_record_full_build(spark, clean)) != []

    rejected = ctx.decoded.where("status != 'accepted'")
    stored = reprocess.write_and_read(reprocess.read_again(rejected, PURCHASING), "again")
    again = reprocess.apply_repaired(ctx, stored, found.mirrors, found.golden)
    assert {tag: _rows(m.rows().select(*PURCHASING[tag].names)) for tag, m in again.mirrors.items()} == mirrors
    assert _rows(again.golden) == _rows(found.golden) and _rows(again.report) == _rows(found.report)


def test_numbers_and_dates_are_repaired_only_where_they_are_clear(spark):
    from mirrorflow.functions.repair import repaired_date, repaired_number

    texts = ["1.234,500", "-12,5", "1234567,1", "1.23,4", "1,234,5", "1.234.567", "12", None, "", " 1,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(repaired_number(rows.t)).collect()] == [
        "1234.500", "-12.5", "1234567.1", "1.23,4", "1,234,5", "1.234.567", "12", None, "", " 1,5"]
    dates = spark.createDataFrame([(t,) for t in ["20260401", "00000000", "2026-04-01", "202604011", None]], "t string")
    assert [r[0] for r in dates.select(repaired_date(dates.t)).collect()] == ["2026-04-01", None, "2026-04-01", "202604011", None]
