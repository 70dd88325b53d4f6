from pyspark.sql import functions as F

from mirrorflow.plans import feed
from mirrorflow.plans.context import FeedContext


def _rows(df):
    return sorted(map(str, df.collect()))


def test_accounting_adds_up(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/po_change_feed.parquet")
    acc = feed.message_accounting(spark, sf_small)
    tot = acc.agg(F.sum("deliveries"), F.sum("landed_rows")).first()
    assert tot[0] == raw.select("kafka_partition", "kafka_offset").distinct().count()
    assert tot[1] == raw.count()
    accepted = acc.where(F.col("outcome") == "accepted").agg(F.sum("deliveries")).first()[0]
    assert accepted + feed.dead_letter_rows(spark, sf_small).count() == tot[0]


def test_out_of_order_matches_pairwise_check(spark, data_root):
    from mirrorflow.functions.values import change_sequence_number, image_field, row_key
    from mirrorflow.plans import mirrors
    from mirrorflow.specs import PURCHASING

    folder = f"{data_root}/odd"
    acc = FeedContext(spark, folder).accepted()
    key = None
    for tag, spec in PURCHASING.items():
        k = row_key(*[image_field(F.col("data"), f) for f in spec.key])
        key = F.when(F.col("tag") == tag, k) if key is None else key.when(F.col("tag") == tag, k)
    cs = F.coalesce(change_sequence_number(F.col("change_sequence")), F.lit(-1).cast("decimal(38,0)"))
    rows = acc.select("kafka_partition", "kafka_offset", "kafka_ts", "tag", key.alias("row_key"),
                      "change_sequence", cs.alias("n")).dropDuplicates(["kafka_partition", "kafka_offset"]).collect()
    by_row = {}
    for r in rows:
        by_row.setdefault((r.tag, r.row_key), []).append(r)
    expected = set()
    for group in by_row.values():
        for d in group:
            earlier = [e for e in group if (e.kafka_ts, e.kafka_partition, e.kafka_offset)
                       < (d.kafka_ts, d.kafka_partition, d.kafka_offset) and e.n > d.n]
            if earlier:
                top = max(earlier, key=lambda e: (e.n, e.change_sequence or ""))
                expected.add((d.kafka_partition, d.kafka_offset, top.change_sequence))
    got = {(r.kafka_partition, r.kafka_offset, r.overtaken_by)
           for r in mirrors.out_of_order_changes(spark, folder).collect()}
    assert got == expected and expected
