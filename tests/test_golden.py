from decimal import Decimal

from feedmaker import envelope, header, hist, item, sched, shipping, write_folder
from mirrorflow.plans import golden


def _golden(spark, tmp_path, msgs, name="g"):
    folder = write_folder(spark, str(tmp_path / name), [(i, envelope(m)) for i, m in enumerate(msgs)])
    return golden.golden_record_full_build(spark, folder).collect()


BASE = [header(), item(), sched(), hist(), shipping()]


def test_base_case(spark, tmp_path):
    rows = _golden(spark, tmp_path, BASE)
    assert len(rows) == 1
    r = rows[0]
    assert r.NET_PRICE_UNIT_AMT == Decimal("2.5") and r.STO_LINE_SCHED_LINE_NET_PRICE_AMT == Decimal("10")
    assert r.STO_SHIP_DESCR == "Confirm text E" and r.STO_SHIP_INSTRN == "Ship text E"
    assert r.STO_LINE_DELV_PRIORITY == "02"


def test_order_type_and_history_filters(spark, tmp_path):
    assert len(_golden(spark, tmp_path, [header(bsart="STO")] + BASE[1:], "a")) == 1
    assert len(_golden(spark, tmp_path, [header(bsart="NB")] + BASE[1:], "b")) == 0
    assert len(_golden(spark, tmp_path, BASE[:3] + [hist(menge="0.000")], "c")) == 0
    assert len(_golden(spark, tmp_path, BASE[:3] + [hist(menge="-1.000")], "d")) == 1
    assert len(_golden(spark, tmp_path, BASE[:3] + [hist(BEWTP="E")], "e")) == 0


def test_fan_out_and_duplicate_history_lines(spark, tmp_path):
    msgs = [header(), item(), sched(etenr="0001"), sched(etenr="0002"),
            hist(belnr="5000000001"), hist(belnr="5000000002"), hist(belnr="5000000003"),
            hist(belnr="5000000003", buzei="0002")]
    assert len(_golden(spark, tmp_path, msgs)) == 6


def test_optional_parts_and_client(spark, tmp_path):
    rows = _golden(spark, tmp_path, [header(MANDT="200"), item(BSTAE="Z009", EVERS=" "), sched(), hist()])
    assert len(rows) == 1
    r = rows[0]
    assert r.STO_LINE_DELV_PRIORITY is None and r.STO_SHIP_DESCR is None and r.DELV_DOC_SHIP_INSTRUCTIONS == " "


def test_zero_quantity_and_half_up_amount(spark, tmp_path):
    zero = _golden(spark, tmp_path, [header(), item(menge="0.000"), sched(), hist()], "z")[0]
    assert zero.NET_PRICE_UNIT_AMT == 0 and zero.STO_LINE_SCHED_LINE_NET_PRICE_AMT is None
    tie = _golden(spark, tmp_path, [header(), item(menge="30.000", netpr="2.50"), sched(), hist()], "t")[0]
    assert tie.STO_LINE_SCHED_LINE_NET_PRICE_AMT == Decimal("3")
