"""When schedule lines of stock-transfer orders were fully delivered, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorflow.operators.golden import qualifying_deliveries, transfer_headers
from mirrorflow.plans.context import FeedContext
from mirrorflow.plans.mirrors import HIGH_SENTINEL, LOW_SENTINEL, with_mirrors

ITEM = ["EBELN", "EBELP"]


def _due(lines: DataFrame) -> DataFrame:
    """Schedule lines with `due`: what their item must have received to cover them and all lines before them."""
    planned = F.when(~F.col("EINDT").isin(LOW_SENTINEL, HIGH_SENTINEL), F.col("EINDT"))
    before = Window.partitionBy(*ITEM).orderBy(F.asc_nulls_last("planned"), "ETENR", "MANDT")
    total = F.sum(F.coalesce("MENGE", F.lit(0).cast("decimal(13,3)"))).over(before.rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("planned", planned).withColumn("due", total.cast("decimal(23,3)"))


def _lasting(deliveries: DataFrame) -> DataFrame:
    """Per item and day, the quantity that was delivered by its end and never fell below that later."""
    days = deliveries.groupBy(*ITEM, "BUDAT").agg(F.sum("MENGE").alias("moved"))
    so_far = Window.partitionBy(*ITEM).orderBy("BUDAT").rowsBetween(Window.unboundedPreceding, 0)
    # Read backwards: a frame that runs to the end would be summed anew for every row.
    from_here = Window.partitionBy(*ITEM).orderBy(F.desc("BUDAT")).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("total", F.sum("moved").over(so_far)).select(
        *ITEM, F.col("BUDAT").alias("day"), F.min("total").over(from_here).cast("decimal(23,3)").alias("due")
    )


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each schedule line with the day from which its item's deliveries covered it for good.

    Deliveries fill an item's lines by date, undated lines last. Corrections (negative
    quantities) can uncover a line again; then the day on which it was last covered counts.
    Days and lines are sorted by quantity together, so no line is paired with all deliveries.
    """
    both = _due(lines).unionByName(_lasting(deliveries), allowMissingColumns=True)
    enough = Window.partitionBy(*ITEM).orderBy(F.desc("due"), F.asc_nulls_last("day"))
    covered = F.min("day").over(enough.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("covered", covered).where(F.col("ETENR").isNotNull())
    delivered_on = F.when(F.col("due") > 0, F.col("covered"))
    return found.select(
        "MANDT", *ITEM, "ETENR", "EINDT", "due",
        delivered_on.alias("delivered_on"),
        F.datediff(delivered_on, "planned").alias("days_late"),
    )


def transfer_delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each schedule line of the stock-transfer orders was fully delivered, and how many days late."""
    ctx = FeedContext(spark, data_dir, materialize=True)
    transfers = transfer_headers(ctx.mirror("EKKO", ["BSART"]))
    lines = ctx.mirror("EKET", ["EINDT", "MENGE"]).join(transfers, "EBELN", "left_semi")
    history = qualifying_deliveries(ctx.mirror("EKBE", ["BEWTP", "BUDAT", "MENGE"])).where("BUDAT IS NOT NULL")
    return delivered_lines(lines, history.join(transfers, "EBELN", "left_semi"))


# Reference SQL (DuckDB): looks up every later day of every line; tests compare it.
LINE_PUNCTUALITY_SQL = with_mirrors(
    ", lines AS (SELECT *, CASE WHEN EINDT NOT IN (DATE '0101-01-01', DATE '9999-12-31') THEN EINDT END AS planned "
    "FROM eket WHERE EBELN IN (SELECT EBELN FROM ekko WHERE BSART IN ('UB', 'STO'))), "
    "wanted AS (SELECT MANDT, EBELN, EBELP, ETENR, EINDT, planned, sum(coalesce(MENGE, 0)) OVER (PARTITION BY EBELN, EBELP "
    "ORDER BY planned NULLS LAST, ETENR, MANDT ROWS UNBOUNDED PRECEDING) AS due FROM lines), "
    "moves AS (SELECT EBELN, EBELP, BUDAT, MENGE FROM ekbe "
    "WHERE BEWTP = 'L' AND VGABE = '8' AND MENGE IS NOT NULL AND BUDAT IS NOT NULL), "
    "totals AS (SELECT d.EBELN, d.EBELP, d.BUDAT, sum(m.MENGE) AS total FROM (SELECT DISTINCT EBELN, EBELP, BUDAT FROM moves) d "
    "JOIN moves m ON m.EBELN = d.EBELN AND m.EBELP = d.EBELP AND m.BUDAT <= d.BUDAT GROUP BY ALL), "
    "done AS (SELECT w.*, CASE WHEN due > 0 THEN (SELECT min(t.BUDAT) FROM totals t WHERE t.EBELN = w.EBELN "
    "AND t.EBELP = w.EBELP AND t.BUDAT > coalesce((SELECT max(s.BUDAT) FROM totals s WHERE s.EBELN = w.EBELN "
    "AND s.EBELP = w.EBELP AND s.total < w.due), DATE '0001-01-01')) END AS delivered_on FROM wanted w) "
    "SELECT MANDT, EBELN, EBELP, ETENR, EINDT, due, delivered_on, date_diff('day', planned, delivered_on) AS days_late FROM done"
)
