"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are the distinct hashed words, word pairs and pairs that skip one word
of a text. FTRL-proximal gives each weight its own learning rate and an L1
penalty leaves most weights at exactly zero, so the model is a short list of
(feature, weight) that every task can hold, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorflow.llm.sampling import bounded_sample
from mirrorflow.llm.words import NOT_ALPHANUMERIC, runs, text_slices, word_hashes

BITS = 20


def _features(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word, word pair and skip pair of a text slice, with repeats."""
    rows, words = word_hashes(part, NOT_ALPHANUMERIC)
    row = np.repeat(np.arange(len(part)), np.diff(rows))
    found = [(row, runs(words, 1))]
    for gap in (0, 1):
        pairs = runs(words, 2, gap)
        inside = row[: len(pairs)] == row[gap + 1 :][: len(pairs)]
        found.append((row[: len(pairs)][inside], pairs[inside]))
    return np.concatenate([r for r, _ in found]), (
        np.concatenate([f for _, f in found]) >> np.uint64(64 - BITS)
    ).astype(np.int64)


@dataclass
class SparseModel:
    """The non-zero weights of a trained model and its bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        dense = np.zeros(1 << BITS, np.float64)
        dense[self.features] = self.weights

        def score(texts: pa.Array) -> np.ndarray:
            out = []
            for _, part in text_slices(texts):
                row, feature = _features(part)
                used = dense[feature] != 0
                pairs = np.unique(row[used] * (1 << BITS) + feature[used])
                sums = np.bincount(pairs >> BITS, dense[pairs & ((1 << BITS) - 1)], len(part))
                out.append(1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30))))
            return np.concatenate(out) if out else np.zeros(0)

        return score


def _ftrl(examples: list[tuple[np.ndarray, int]], epochs: int, alpha: float, beta: float, l1: float, l2: float):
    """FTRL-proximal over (features, label) examples; feature 2 ** BITS is the bias, free of L1."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0

    def weights(i):
        return np.where(
            np.abs(z[i]) <= penalty[i], 0.0, (np.sign(z[i]) * penalty[i] - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        )

    for _ in range(epochs):
        for features, label in examples:
            w = weights(features)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[features] += g - (np.sqrt(n[features] + g * g) - np.sqrt(n[features])) / alpha * w
            n[features] += g * g
    return weights(np.arange(len(z)))


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 12_000,
    epochs: int = 3,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.0,
) -> SparseModel:
    """Fit on rows with a 0/1 label; beyond `max_documents` rows, on a hash sample of about that many.

    FTRL visits examples one after the other, so this bounded sample is read by
    one task, in an order set by the hash of the id. Rows with a null label are
    ignored. Without any labelled row the model scores everything 0.5. The default
    rate and penalties had the least loss in cross-validation within training rows.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    sample = (
        bounded_sample(rows, F.col(id_col), max_documents)
        .select(F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
        .repartition(1)
        .sortWithinPartitions("place", "text", "label")
    )

    def fit(batches):
        examples = []
        for batch in batches:
            labels = batch["label"].to_pylist()
            for start, part in text_slices(batch["text"]):
                row, feature = _features(part)
                pairs = np.unique(row * (1 << BITS) + feature)
                cuts = np.searchsorted(pairs, np.arange(len(part) + 1) << BITS)
                for k in range(len(part)):
                    own = pairs[cuts[k] : cuts[k + 1]] & ((1 << BITS) - 1)
                    examples.append((np.r_[own, 1 << BITS].astype(np.int32), labels[start + k]))
        w = _ftrl(examples, epochs, alpha, beta, l1, l2)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], ["feature", "weight"])

    found = sample.mapInArrow(fit, "feature long, weight double").toPandas()
    bias = found.loc[found.feature == 1 << BITS, "weight"].sum()
    found = found[found.feature < 1 << BITS]
    return SparseModel(found.feature.to_numpy(np.int64), found.weight.to_numpy(np.float64), float(bias))


def score_toxicity(docs: DataFrame, model: SparseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and a score from 0 to 1 for every row; whole texts are read.

    Null and empty texts get the model's prior. Other columns are ignored.
    """

    def run(batches):
        score = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score(batch["text"]))], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
