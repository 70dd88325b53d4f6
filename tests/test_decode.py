from pyspark.sql import functions as F

from feedmaker import envelope, feed_rows, header, hist, item
from mirrorflow.functions.decode import accepted_changes, decode, parse_envelope
from mirrorflow.specs import EKPO, FEED_SCHEMA, PURCHASING


def _decoded(spark, values):
    df = spark.createDataFrame(feed_rows([(i, v) for i, v in enumerate(values)]), FEED_SCHEMA)
    return decode(df, PURCHASING)


def _status(spark, values):
    return [(r.status, r.field) for r in _decoded(spark, values).orderBy("kafka_offset").collect()]


def test_reasons_in_order(spark):
    values = [
        "", "null", "{}", "plain words", envelope(item())[:40],  # damaged text, made up
        envelope({"EBELN": "1"}), envelope({"EBELN": "1", "Table": None}),
        envelope(item(Table="ekpo")), envelope(item(Table=" EKPO")), envelope(item(Table="EKKN")),
        envelope({k: v for k, v in item().items() if k != "EBELN"}),
        envelope(item(MENGE="abc", AEDAT="2026-02-30")),
        envelope(item(MENGE="1.234,500")),
        envelope(item()),
    ]
    got = _status(spark, values)
    assert got == [
        ("malformed_json", None), ("malformed_json", None), ("malformed_json", None), ("malformed_json", None),
        ("malformed_json", None), ("missing_table", None), ("missing_table", None),
        ("unknown_table", None), ("unknown_table", None), ("unknown_table", None),
        ("null_key", "EBELN"), ("bad_value", "AEDAT"), ("bad_value", "MENGE"), ("accepted", None),
    ]


def test_blank_typed_values_are_null_not_bad(spark):
    got = _status(spark, [envelope(item(MENGE="   ", AEDAT="", NETPR=None))])
    assert got == [("accepted", None)]
    parsed = parse_envelope(spark.createDataFrame(feed_rows([(0, envelope(item(MENGE="  ", EBELP=" ")))]), FEED_SCHEMA))
    row = accepted_changes(parsed, EKPO).collect()[0]
    assert row.MENGE is None and row.EBELP == " "


def test_typing_rounds_half_up_and_keeps_sentinels(spark):
    parsed = parse_envelope(spark.createDataFrame(
        feed_rows([(0, envelope(item(MENGE="2.0005", NETPR="-1.005", AEDAT="0101-01-01", ANZSN=7)))]), FEED_SCHEMA))
    row = accepted_changes(parsed, EKPO).collect()[0]
    assert str(row.MENGE) == "2.001" and str(row.NETPR) == "-1.01"
    assert row.AEDAT.year == 101 and row.ANZSN == 7


def test_classified_and_parsed_paths_agree(spark):
    values = [envelope(item(MENGE=m)) for m in ("1", "x", " ", "12345678901.5", "3.2")]
    values += [envelope(header(AEDAT="20260304")), envelope(hist(MENGE="-2"))]
    df = spark.createDataFrame(feed_rows([(i, v) for i, v in enumerate(values)]), FEED_SCHEMA)
    for tag, spec in PURCHASING.items():
        a = accepted_changes(decode(df, PURCHASING), spec).drop("_ord").collect()
        b = accepted_changes(parse_envelope(df), spec).drop("_ord").collect()
        assert sorted(map(str, a)) == sorted(map(str, b)), tag


def test_route_is_exact_and_copies_count_once(spark):
    values = [envelope(item()), envelope(item(Table="EKPO "))]
    rows = feed_rows([(0, values[0]), (1, values[1])]) + feed_rows([(0, values[0])])
    d = decode(spark.createDataFrame(rows, FEED_SCHEMA), PURCHASING)
    routed = d.where(F.col("route").isNotNull()).dropDuplicates(["kafka_partition", "kafka_offset"])
    assert routed.count() == 1


def test_conversions_do_not_multiply_with_fields(spark):
    decoded = _decoded(spark, [envelope(item())])
    kinds = {k for spec in PURCHASING.values() for _, k in spec.typed_fields}
    checks = decoded._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")
    assert 0 < checks <= len(kinds)


def test_dates_are_cast_without_a_formatter(spark):
    texts = ["2024-02-29", "2026-02-29", "2026-13-01", "2026-2-01", " 2026-02-01", "2026-02-01\n", "2026-02-01T00", "0101-01-01", "9999-12-31"]
    decoded = _decoded(spark, [envelope(item(AEDAT=text)) for text in texts])
    good = [text for text, r in zip(texts, decoded.orderBy("kafka_offset").collect()) if r.status == "accepted"]
    assert good == ["2024-02-29", "0101-01-01", "9999-12-31"]
    typed = accepted_changes(decoded, EKPO)
    assert sorted(str(r.AEDAT) for r in typed.select("AEDAT").collect()) == sorted(good)
    assert "gettimestamp" not in typed._jdf.queryExecution().optimizedPlan().toString()
