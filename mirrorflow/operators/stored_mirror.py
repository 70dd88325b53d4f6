"""A mirror kept as a partitioned table, whose upserts rewrite only the partitions they touch.

Rows are partitioned by a hash of the order number, which is part of every key,
so a batch of changes needs just the partitions of its orders: its cost follows
the change, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from mirrorflow.functions.decode import snapshot_order
from mirrorflow.operators.mirror import upsert
from mirrorflow.specs import TableSpec

PART = "order_part"


class StoredMirror:
    """The mirror of one table in a folder, for one writer at a time.

    A batch is written whole to `staged/n` first, then put in place of the old
    partitions, then marked in `applied/n`. A writer that was stopped halfway
    leaves a staged batch without a mark; the next `apply` puts it in place
    before anything else. Until then, `rows` may lack the partitions of that batch.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec, parts: int = 256):
        """`parts` must stay the same for the life of the folder."""
        self.spark, self.folder, self.spec, self.parts = spark, folder.rstrip("/"), spec, parts
        order_type = spark.range(0).select(snapshot_order().alias("_ord")).schema["_ord"].dataType
        self.schema = StructType([*spec.schema.fields]).add("_ord", order_type).add(PART, IntegerType())

    def create(self, rows: DataFrame) -> StoredMirror:
        """Fill the mirror; fails if the folder has one. Rows without `_ord` precede all changes."""
        order = F.col("_ord") if "_ord" in rows.columns else snapshot_order().alias("_ord")
        rows = rows.select(*self.spec.names, order)
        self._spread(rows).write.partitionBy(PART).parquet(f"{self.folder}/rows")
        return self

    def rows(self) -> DataFrame:
        """The current row of every key, with `_ord`."""
        return self._read("rows").drop(PART)

    def apply(self, changes: DataFrame) -> list[int]:
        """Upsert typed changes with `_ord`; returns the partitions that were rewritten.

        Changes may repeat, come late or have been applied before: the last in
        change order stays. `changes` is read twice.
        """
        number = self._settle()
        changes = changes.withColumn(PART, self._part())
        touched = sorted(r[0] for r in changes.select(PART).distinct().collect())  # at most `parts` numbers
        if touched:
            stored = self._read("rows").where(F.col(PART).isin(touched))
            new = self._spread(upsert(stored, changes, self.spec))
            new.write.mode("overwrite").partitionBy(PART).parquet(f"{self.folder}/staged/{number}")
            self._put(number)
            path, files = self._path(f"staged/{number}")
            files.delete(path, True)
        return touched

    def _part(self):
        return F.pmod(F.xxhash64("EBELN"), F.lit(self.parts)).cast("int")

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rows with their partition, few tasks to a partition, but several for one that holds a very large order."""
        return rows.withColumn(PART, self._part()).hint("rebalance", F.col(PART))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, name: str) -> bool:
        path, files = self._path(name)
        return files.exists(path)

    def _settle(self) -> int:
        """Finish a batch that was staged but not put in place; returns the next batch's number."""
        path, files = self._path("applied")
        done = [int(f.getPath().getName()) for f in files.listStatus(path)] if files.exists(path) else []
        number = max(done, default=-1) + 1
        if self._exists(f"staged/{number}/_SUCCESS"):
            self._put(number)
            number += 1
        return number

    def _put(self, number: int) -> None:
        staged = self._read(f"staged/{number}").hint("rebalance", F.col(PART))
        write = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy(PART).parquet(f"{self.folder}/rows")
        path, files = self._path(f"applied/{number}")
        files.create(path, True).close()
