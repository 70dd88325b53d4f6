"""Exact deduplication of texts against a persistent digest index.

The index is an external table with one row per distinct text ever kept: the
SHA-256 of the normalised text and the id of the row that stays. It is bucketed
and sorted by digest, so a new batch reaches it by a sort-merge anti-join that
moves only the batch's digests. Digests the index lacks are appended; running a
batch again appends nothing, so a job that died half way is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.session import write_and_read


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The digest table stored at `path`; created there if absent.

    `buckets` is fixed when the index is created: choose it so that a bucket of
    40-byte rows fits a task when the index has its final size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )

    def append_new(self, groups: DataFrame) -> None:
        """Add the (digest, keep_id) rows whose digest the index lacks."""
        known = self.spark.table(self.table).select("digest").hint("merge")
        new = groups.select("digest", "keep_id").join(known, "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)

    def kept(self) -> DataFrame:
        return self.spark.table(self.table)


def _verdicts(docs: DataFrame, index: DigestIndex, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    digests = write_and_read(
        docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append_new(groups)
    verdicts = groups.drop("keep_id").join(index.kept().hint("merge"), "digest")
    return digests, write_and_read(verdicts, "digest_verdicts")


def find_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, keep_id, group_size, kept and text_sha256.

    keep_id is the row that stays: the one the index already holds for this
    text, else the smallest id of the batch that has it. group_size counts the
    batch's rows with the text. Null texts equal empty ones. Rows that repeat
    an id and text share their verdict; a text found only in rows with a null id
    keeps them with a null keep_id. Other columns are ignored.
    """
    digests, verdicts = _verdicts(docs, index, id_col, text_col)
    return digests.join(verdicts, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_first(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, all columns, that stay: one for each text that is new to the index.

    The join is on id and digest together, so a text with very many copies
    spreads over all tasks. Of rows that repeat both, one stays.
    """
    digests, verdicts = _verdicts(docs, index, id_col, text_col)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).cast("long").alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
    )
    stays = verdicts.select(F.col("keep_id"), F.col("digest").alias("kept_digest"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("kept_digest"))
    return rows.join(stays, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
