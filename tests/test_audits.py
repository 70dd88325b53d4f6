"""Audits over small feeds made up for the tests."""

from decimal import Decimal

from feedmaker import envelope, header, hist, item, sched, write_folder
from mirrorflow.plans import audits

KEY = "100+4500000001+00010"


def test_a_row_is_reloaded_until_a_later_change_is_accepted(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path / "data"), [
        (0, envelope(item(MENGE="abc"), cs="5")),
        (1, envelope(item(), cs="4")),  # older than the reject
        (2, envelope(item(ebelp="00020", MENGE="abc"), cs="1")),
        (3, envelope(item(ebelp="00020"), cs="2")),  # repairs it
        (4, envelope(item(ebelp="00030", MENGE="abc"), cs="1")),  # never stored
        (5, envelope(item(ebelp="00030", MENGE="abc"), cs="1")),  # the same message again
    ])
    rows = {r.row_key: (r.tag, r.open_changes, r.in_mirror) for r in audits.rows_to_reload(spark, folder).collect()}
    assert rows == {KEY: ("EKPO", 1, True), "100+4500000001+00030": ("EKPO", 1, False)}


def test_before_images_show_lost_changes(spark, tmp_path):
    first, second, fourth = item(MENGE="1.000"), item(MENGE="2.000"), item(MENGE="4.000")
    folder = write_folder(spark, str(tmp_path / "data"), [
        (0, envelope(second, op="UPDATE", cs="2", before=item(MENGE="1.0"))),  # equals the stored row
        (1, envelope(fourth, op="UPDATE", cs="4", before=item(MENGE="3.000", MATNR="MAT2"))),  # change 3 is missing
        (2, envelope(fourth, op="UPDATE", cs="4", before=item(MENGE="3.000", MATNR="MAT2"))),
        (3, envelope(item(ebelp="00020"), op="UPDATE", cs="5", before=item(ebelp="00020"))),  # row never seen
    ], {"EKPO": [first]})
    rows = {r.kafka_offset: (r.tag, r.row_key, r.gap, r.fields) for r in audits.lost_change_audit(spark, folder).collect()}
    assert rows == {
        1: ("EKPO", KEY, "mismatch", ["MATNR", "MENGE"]),
        3: ("EKPO", "100+4500000001+00020", "no_version", []),
    }


def test_transfer_quantities_are_counted_once(spark, tmp_path):
    moves = [hist(belnr="1"), hist(belnr="2", BEWTP="U", VGABE="6", menge="3.000"), hist(belnr="3", BEWTP="E", menge="1.000")]
    folder = write_folder(spark, str(tmp_path / "data"), [(0, envelope(hist(belnr="4", BEWTP="E", menge="-0.500")))], {
        "EKKO": [header(), header("4500000002", "NB")],
        "EKPO": [item(), item(ebelp="00020"), item("4500000002")],
        "EKET": [sched(), sched(etenr="0002")],
        "EKBE": moves,
    })
    rows = {r.EBELP: tuple(r)[7:] for r in audits.transfer_item_progress(spark, folder).collect()}
    assert rows == {
        "00010": tuple(map(Decimal, ("4", "8", "4", "3", "0.5", "2.5"))),
        "00020": tuple(map(Decimal, ("4", "0", "0", "0", "0", "0"))),
    }
