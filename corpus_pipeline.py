"""Corpus preparation: from raw documents to packed training sequences.

Stages run in order, each over everything the one before kept. A stage's result
is written as Parquet and read again before the next one starts, so lineage
stays short and a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.llm import exact_dedup, jaccard, language, packing, personal_data
from mirrorflow.llm.queries import documents, tokenizer_path
from mirrorflow.session import new_work_dir, write_and_read


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language (null, empty, symbols only); fill in missing languages."""
    return language.keep_identified(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of the documents that share a text."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest_index"))
    return exact_dedup.keep_first(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group connected by a word-shingle similarity of 0.8."""
    dropped = jaccard.jaccard_components(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and bring n_chars up to date."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with the token ids, into sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs, tokenizer_path()).withColumn("piece", F.monotonically_increasing_id())
    pieces = write_and_read(pieces, "pieces")
    # Places depend on lengths alone; the ids follow by a join, so no worker holds a shard's ids.
    return packing.pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
