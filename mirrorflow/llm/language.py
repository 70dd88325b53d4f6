"""Language identification of mixed-language text.

Each word gets one score per language from hashed letter n-grams; the script of
its first letter narrows the languages that can claim it. A Viterbi pass over a
document's words with a penalty for each switch then labels spans, so one
foreign or odd word does not break a span but a quoted paragraph does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorflow.llm.memory import released
from mirrorflow.llm.sampling import bounded_sample
from mirrorflow.llm.words import text_slices

GRAM_BITS = 16
SLICE = 8_000_000
SWITCH_PENALTY = 12.0
WORST_WORD = -8.0

# First code point of each range and the script it belongs to; 0 stands for no particular script.
SCRIPT_RANGES = [
    (0x0000, 0), (0x0041, 1), (0x0250, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6),
    (0x0700, 0), (0x0900, 7), (0x0980, 0), (0x0E00, 8), (0x0E80, 0), (0x10A0, 9), (0x1100, 10), (0x1200, 0),
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 11), (0x3100, 0), (0x3400, 12), (0xA000, 0), (0xAC00, 10),
    (0xD7B0, 0), (0xF900, 12), (0xFB00, 0), (0x20000, 12), (0x30000, 0),
]
_RANGE_STARTS = np.array([a for a, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([b for _, b in SCRIPT_RANGES])
SCRIPTS = 13


def _split(part: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(first word of each row, number of each word's form, the distinct lower-case forms)."""
    words = pc.utf8_split_whitespace(part)
    rows = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
    flat = words.flatten()
    full = pc.not_equal(flat, "")  # white space at either end of a text leaves an empty word
    rows = np.r_[0, np.cumsum(np.asarray(full, bool))][rows]
    coded = flat.filter(full).dictionary_encode()
    return rows, np.asarray(coded.indices, np.int64), pc.utf8_lower(coded.dictionary)


def _letters(forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each form's number of letters and the script of its first letter."""
    count = np.asarray(pc.count_substring_regex(forms, r"\p{L}"), np.int64)
    first = pc.struct_field(pc.extract_regex(forms, r"(?P<a>\p{L})"), "a").fill_null("\0")
    points = np.frombuffer("".join(x or "\0" for x in first.to_pylist()).encode("utf-32-le"), np.uint32)
    return count, _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, points, "right") - 1]


def _grams(forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(form, gram) for the 1 to 4 byte windows of every form between blanks."""
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(none, forms.cast(pa.large_string()), none, blank)
    offsets = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset : padded.offset + len(padded) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(padded.buffers()[2], np.uint8, size, int(offsets[0])).astype(np.uint64)
    form = np.repeat(np.arange(len(padded), dtype=np.int32), np.diff(offsets))
    owners, codes, code = [], [], np.zeros(size, np.uint64)
    for width in range(1, 5):
        n = max(0, size - width + 1)
        code = code[:n] * np.uint64(257) + data[width - 1 : width - 1 + n] + np.uint64(1)
        inside = form[:n] == form[size - n :]
        owners.append(form[:n][inside])
        codes.append((code[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BITS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(codes)


@dataclass
class LanguageModel:
    """Log-probabilities of letter n-grams by language, and which scripts each language uses."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct form: its letters, and one score per language (0 for the best)."""
        letters, script = _letters(forms)
        owner, gram = _grams(forms)
        total = np.stack([np.bincount(owner, self.grams[k][gram], len(forms)) for k in range(len(self.languages))], axis=1)
        allowed = self.scripts[:, script].T
        allowed |= ~allowed.any(axis=1)[:, None]
        total = np.where(allowed, total, -np.inf)
        total -= total.max(axis=1)[:, None]
        return letters, np.maximum(total, WORST_WORD).astype(np.float32)


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", max_documents: int = 12_000
) -> LanguageModel:
    """Count n-grams by language over rows with a label; beyond `max_documents` rows, over a hash sample of about that many.

    Without any labelled text there is one language, `unknown`.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sample = bounded_sample(rows, F.col(id_col), max_documents)

    def count(batches):
        found: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for start, part in text_slices(batch["text"], SLICE):
                labels = np.array(batch["label"].slice(start, len(part)).to_pylist(), object)
                rows_, word, forms = _split(part)
                letters, script = _letters(forms)
                owner, gram = _grams(forms)
                keep = letters[owner] > 0
                owner, gram = owner[keep], gram[keep]
                of_word = np.repeat(labels, np.diff(rows_))
                for label in set(labels.tolist()):
                    n = np.bincount(word[of_word == label], minlength=len(forms))
                    grams, scripts = found.setdefault(label, [np.zeros(1 << GRAM_BITS), np.zeros(SCRIPTS)])
                    grams += np.bincount(gram, n[owner], 1 << GRAM_BITS)
                    scripts += np.bincount(script, n * (letters > 0), SCRIPTS)
        for label, (grams, scripts) in found.items():
            yield pa.RecordBatch.from_pylist([{"label": label, "grams": grams.tobytes(), "scripts": scripts.tobytes()}])

    counts = (
        sample.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
        .repartition(6)
        .mapInArrow(released(count), "label string, grams binary, scripts binary")
        .collect()
    )
    languages = sorted({r.label for r in counts})
    if not languages:
        return LanguageModel(["unknown"], np.zeros((1, 1 << GRAM_BITS)), np.ones((1, SCRIPTS), bool))
    grams = np.stack([sum(np.frombuffer(r.grams) for r in counts if r.label == k) for k in languages])
    scripts = np.stack([sum(np.frombuffer(r.scripts) for r in counts if r.label == k) for k in languages])
    logs = np.log((grams + 0.5) / (grams.sum(axis=1, keepdims=True) + 0.5 * grams.shape[1]))
    return LanguageModel(languages, logs, scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def viterbi(rows: np.ndarray, scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, given one penalty for every switch; all rows advance together."""
    lengths = np.diff(rows)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    starts, lengths = rows[:-1][order], lengths[order]
    labels = np.zeros(len(scores), np.uint8)
    if not len(order):
        return labels
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    origin = np.zeros(scores.shape, np.uint8)
    stay = np.arange(scores.shape[1], dtype=np.uint8)
    best = scores[starts].copy()
    for t in range(1, lengths[0]):
        n = active[t]
        now = best[:n]
        switched = now.max(axis=1, keepdims=True) - penalty
        at = starts[:n] + t
        origin[at] = np.where(now >= switched, stay, now.argmax(axis=1).astype(np.uint8)[:, None])
        best[:n] = np.maximum(now, switched) + scores[at]
    label = best.argmax(axis=1)
    for t in range(lengths[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = label[:n]
        label[:n] = origin[at, label[:n]] if t else label[:n]
    return labels


def _predict(model: LanguageModel, part: pa.Array):
    """(index of the language or of `und`, score, span rows, span languages, first words, last words) of a text slice."""
    rows, word, forms = _split(part)
    letters, scores = model.word_scores(forms)
    labels = viterbi(rows, scores[word] * (letters[word] > 0)[:, None])
    row = np.repeat(np.arange(len(part)), np.diff(rows))
    width = len(model.languages)
    share = np.bincount(row * width + labels, letters[word], len(part) * width).reshape(-1, width)
    total = share.sum(axis=1)
    pick = np.where(total > 0, share.argmax(axis=1), width)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (labels[1:] != labels[:-1])
    first = np.flatnonzero(new & (total[row] > 0))
    last = np.minimum(np.r_[first[1:], len(row)], rows[row[first] + 1]) - 1
    begin = rows[row[first]]
    return pick, share.max(axis=1) / np.maximum(total, 1), row[first], labels[first], first - begin, last - begin


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, lang_pred, score and spans of every row; whole texts are read.

    lang_pred is the language whose spans hold the most letters (of equals, the
    first by name), score its share of all letters, and spans the list of
    (lang, first_word, last_word), counting white-space separated words from 0.
    A null text, or one without a letter, is `und` with score 0 and no spans.
    Other columns are ignored.
    """
    names = np.array([*model.languages, "und"], object)

    def run(batches):
        for batch in batches:
            for start, part in text_slices(batch["text"], SLICE):
                pick, score, row, language, first, last = _predict(model, part)
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[language], pa.string()), pa.array(first), pa.array(last)],
                    ["lang", "first_word", "last_word"],
                )
                offsets = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(start, len(part)),
                        pa.array(names[pick], pa.string()),
                        pa.array(score),
                        pa.ListArray.from_arrays(offsets, spans),
                    ],
                    ["id", "lang_pred", "score", "spans"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, lang_pred string, score double, spans array<struct<lang:string,first_word:long,last_word:long>>"
    return rows.mapInArrow(released(run), schema).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows, with all their columns, whose text has an identifiable language (not `und`).

    A null in `lang_col`, if there is such a column, becomes the predicted language.
    """

    def run(batches):
        for batch in batches:
            for start, part in text_slices(batch[text_col], SLICE):
                best = np.asarray(_predict(model, part)[0])
                rows, at = batch.slice(start, len(part)), batch.schema.get_field_index(lang_col)
                if at >= 0:
                    field = batch.schema.field(at)
                    names = pa.array([*model.languages, None], field.type)
                    predicted = names.take(pa.array(np.minimum(best, len(model.languages))))
                    rows = rows.set_column(at, field, pc.coalesce(rows.column(at), predicted))
                yield rows.filter(pa.array(best < len(model.languages)))

    return docs.mapInArrow(released(run), docs.schema)
