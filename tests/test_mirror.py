from feedmaker import envelope, item, write_folder
from mirrorflow.plans import mirrors


def _items(spark, tmp_path, messages, snapshots=None):
    folder = write_folder(spark, str(tmp_path / "data"), messages, snapshots)
    return {(r.EBELN, r.EBELP): r for r in mirrors.sync_mirror_items(spark, folder).collect()}


def test_change_order_wins_over_arrival(spark, tmp_path):
    m = _items(spark, tmp_path, [
        (0, envelope(item(MENGE="2.000"), cs="2")),
        (5, envelope(item(MENGE="1.000"), cs="1")),
    ])
    assert str(m[("4500000001", "00010")].MENGE) == "2.000"


def test_delete_is_stored_and_missing_fields_are_null(spark, tmp_path):
    m = _items(spark, tmp_path, [
        (0, envelope(item(MATNR="OLD"), cs="1")),
        (1, envelope({k: v for k, v in item(EXTRA_FIELD="x").items() if k != "MATNR"}, op="UPDATE", cs="2")),
        (2, envelope(item(ebelp="00020", LOEKZ="L"), op="DELETE", cs="3")),
    ])
    assert m[("4500000001", "00010")].MATNR is None
    assert m[("4500000001", "00020")].LOEKZ == "L"


def test_snapshot_row_is_replaced_and_rejects_change_nothing(spark, tmp_path):
    m = _items(spark, tmp_path, [
        (0, envelope(item(MENGE="abc"), cs="9")),
        (1, envelope(item(MENGE="7.000"), cs=None)),
    ], snapshots={"EKPO": [item(MENGE="5.000")]})
    assert str(m[("4500000001", "00010")].MENGE) == "7.000"


def test_null_change_sequence_sorts_first(spark, tmp_path):
    m = _items(spark, tmp_path, [
        (0, envelope(item(MENGE="1.000"), cs="3")),
        (1, envelope(item(MENGE="2.000"), cs=None)),
    ])
    assert str(m[("4500000001", "00010")].MENGE) == "1.000"
