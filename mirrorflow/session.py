"""Spark session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime re-planning, skew-join
# splitting, partition coalescing), UTC session time and no UI server.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("mirrorflow").config("spark.driver.memory", "16g")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; a local session without it gets a new
    folder, which is also registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="mirrorflow-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/mirrorflow/{name}/{uuid.uuid4().hex}"


def write_and_read(df, name: str, *partition_by: str):
    """Write a DataFrame under the shared work folder and return it read back.

    Used where one intermediate result feeds several branches of a plan: it is
    computed once, later stages read Parquet with real size statistics, and the
    lineage is cut (a lost executor re-reads the files instead of recomputing).
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    # An empty partitioned table has no file to take the schema from.
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    return reader.parquet(path)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps side by side and return their results in order.

    A step's small jobs and last tasks leave cores idle, which the other steps then use.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
