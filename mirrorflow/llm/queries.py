"""Jobs over the tables `documents`, `labels` and `embeddings` of a data folder.

Each takes (spark, folder) and returns one row per document, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorflow.llm import embeddings, exact_dedup, jaccard, language, packing, personal_data, segmentation, token_files
from mirrorflow.llm import toxicity
from mirrorflow.session import new_work_dir, write_and_read

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
BYTE_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest_index"))
    return exact_dedup.find_copies(documents(spark, folder), index)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; fold 0 of 5 is held out from training."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed into sequences of 2048, with a checksum of each piece."""
    pieces = packing.cut_documents(documents(spark, folder), tokenizer_path())
    stored = write_and_read(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(stored).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of 0.8 or more of their five-word shingles."""
    return jaccard.jaccard_components(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is held out from training."""
    docs = documents(spark, folder)
    model = language.train(docs.where(fold(4) != 2))
    return language.identify(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a checksum and the list of personal data spans of every document."""
    found = personal_data.find_personal_data(documents(spark, folder))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal label connected by a cosine of 0.93 or more."""
    return embeddings.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled subword segmentations of every document, as lengths and checksums, decoded again to compare."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    found = segmentation.sample_segmentations(documents(spark, folder), model)
    return found.select(
        "doc_id", "sample", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "log_prob", "log_inclusion", "restored"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as compact token files and read them back: each document's place, length and checksum."""
    out = new_work_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, folder), out, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE))
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
