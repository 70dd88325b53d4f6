"""Sampled subword segmentations, without replacement, and their decoding.

A text's lattice has an edge for every vocabulary piece that matches at a
position. Gumbel top-k draws k different segmentations in one best-first search:
every unexplored part of the lattice is a region with the perturbed
log-probability of its best member, and the region with the largest value is
followed next. Following a region fixes its next segmentation and splits the
rest of it into smaller regions, one for each position where a path can branch.

White space is part of the lattice, as the model encodes it: a text starts with a
blank mark, blanks are marks, and line breaks and tabs are bytes. So decoding
returns the exact text.

Piece probabilities follow Zipf's law over the vocabulary's merge ranks. All
random numbers derive from the row's id, so a row gets the same samples on
every run and in every partition.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorflow.llm.memory import released, reuse_freed
from mirrorflow.llm.words import mix, text_slices

LATTICE_BYTES = 2_000_000
SEARCH_WORDS = 200_000
FILTER_BITS = 20
BYTE_LOG_PROB = -11.0
MARK = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, by length, as sorted hashes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.first_byte = model.piece_to_id("<0x00>")
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.prefixes: dict[int, np.ndarray] = {}
        found: dict[int, list] = {}
        prefixes: dict[int, set] = {}
        surfaces = []
        self.breaks = np.zeros(256, bool)  # breaks that no piece holds
        self.breaks[[ord(c) for c in "\t\n" if not any(c in model.id_to_piece(i) for i in range(len(model)))]] = True
        for i in range(len(model)):
            surfaces.append(_surface(model, i))
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i):
                continue
            h = 0
            points = [ord(c) for c in model.id_to_piece(i)]
            for k, c in enumerate(points, 1):
                h = (h * 1_000_003 + c + 1) % 2**64
                prefixes.setdefault(k, set()).add(h)
            found.setdefault(len(points), []).append((h, i, -np.log(30.0 - model.get_score(i))))
        for n, rows in found.items():
            rows.sort()
            self.pieces[n] = tuple(np.array([r[k] for r in rows], t) for k, t in enumerate((np.uint64, np.int64, np.float64)))
        self.prefixes = {n: Hashes(np.array(sorted(hs), np.uint64)) for n, hs in prefixes.items()}
        self.pieces = {n: (Hashes(p[0]), *p[1:]) for n, p in self.pieces.items()}
        heads = [s if model.is_byte(i) else s.removeprefix(b" ") for i, s in enumerate(surfaces)]
        self.surfaces = pa.array(surfaces + heads, pa.large_binary())

    def units(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """(rows, units): row i is units[rows[i]:rows[i + 1]], each a run of blanks or a break with what follows it.

        No piece reaches over the start of a unit. Takes a large_string array without nulls.
        """
        blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(blank, texts, none))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        if size == 0:
            return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.large_string())
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
        offsets = offsets - offsets[0]
        begins = data == 0x20
        begins[1:] &= data[:-1] != 0x20
        begins |= self.breaks[data]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        units = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, size]), pa.py_buffer(data))
        return np.searchsorted(starts, offsets), units

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null lists give empty texts."""
        bounds = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(ids), 0), np.int64))]
        flat = np.array(ids.flatten(), np.int64)
        flat[bounds[:-1][np.diff(bounds) > 0]] += len(self.surfaces) // 2  # the mark at a text's start is not part of it
        parts = self.surfaces.take(pa.array(flat))
        ends = np.frombuffer(parts.buffers()[1], np.int64)[bounds] if len(flat) else bounds
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), parts.buffers()[2]])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that no text has, such as half a character
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())


def _surface(model, i: int) -> bytes:
    if model.is_byte(i):
        return bytes([int(model.id_to_piece(i)[3:5], 16)])
    if model.is_control(i):
        return b""
    return " \u2047 ".encode() if model.is_unknown(i) else model.id_to_piece(i).replace(MARK, " ").encode()


class Hashes:
    """A sorted array of hashes behind a bit filter that turns most misses away."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slot(values)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * _STEP) >> np.uint64(64 - FILTER_BITS)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in `wanted` that are here, their places here)."""
        maybe = np.flatnonzero(self.filter[self._slot(wanted)])
        at = np.minimum(np.searchsorted(self.values, wanted[maybe]), len(self.values) - 1)
        hit = self.values[at] == wanted[maybe]
        return maybe[hit], at[hit]


class Lattice:
    """Edges of all distinct units (words) of a text slice; a word's nodes are its characters and its end."""

    def __init__(self, vocabulary: Vocabulary, forms: list[str]):
        raw = np.frombuffer("".join(w + "\0" for w in forms).encode("utf-32-le"), np.uint32).astype(np.uint64)
        # blanks are marks; a mark that the text itself has matches no piece, so it stays apart from them as bytes
        points = np.where(raw == 0x20, np.uint64(ord(MARK)), np.where(raw == ord(MARK), np.uint64(0x110000), raw))
        sizes = np.fromiter(map(len, forms), np.int64, len(forms)) + 1
        ends = np.cumsum(sizes) - 1
        end_of = np.repeat(ends, sizes)
        self.starts = np.r_[0, ends[:-1] + 1] if len(forms) else np.zeros(0, np.int64)
        inside = np.ones(len(points), bool)
        inside[ends] = False
        at = np.flatnonzero(inside)
        left = end_of[at] - at
        codes, covered = np.zeros(len(at), np.uint64), np.zeros(len(points), bool)
        source, target, piece, score = [], [], [], []
        for n in range(1, max(vocabulary.prefixes) + 1):
            go = left >= n
            at, left, codes = at[go], left[go], codes[go] * np.uint64(1_000_003) + points[at[go] + n - 1] + np.uint64(1)
            if n in vocabulary.pieces and len(at):
                hashes, ids, scores = vocabulary.pieces[n]
                hit, k = hashes.find(codes)
                source.append(at[hit]), target.append(at[hit] + n), piece.append(ids[k]), score.append(scores[k])
                if n == 1:
                    covered[at[hit]] = True
            go = vocabulary.prefixes[n].find(codes)[0]
            at, left, codes = at[go], left[go], codes[go]
        bare = np.flatnonzero(inside & ~covered)  # characters without a piece of their own fall back to bytes
        size = 1 + (raw[bare] > 0x7F) + (raw[bare] > 0x7FF) + (raw[bare] > 0xFFFF)
        source.append(bare), target.append(bare + 1), piece.append(-1 - raw[bare].astype(np.int64)), score.append(BYTE_LOG_PROB * size)
        source, target, piece, score = (np.concatenate(x) for x in (source, target, piece, score))
        self.target = target
        mass = self._masses(source, score, end_of)
        log_p = score + mass[target] - mass[source]
        order = np.argsort(source - np.exp(log_p) / 2, kind="stable")  # by node, its likeliest edge first
        source, self.target, self.piece, self.log_p = source[order], target[order], piece[order], log_p[order]
        self.source, self.p = source, np.exp(self.log_p)
        self.first = np.r_[0, np.cumsum(np.bincount(source, minlength=len(points)))]
        self.sums = np.r_[0.0, np.cumsum(self.p)]
        self.at_end = ~inside

    def _masses(self, source, score, end_of) -> np.ndarray:
        """Log of the summed probability of all ways from each node to its word's end."""
        mass = np.zeros(len(end_of))
        distance = end_of[source] - source
        order = np.argsort(distance * len(end_of) + source, kind="stable")
        cuts = np.cumsum(np.bincount(distance, minlength=1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            own = order[a:b]
            if len(own):
                at = source[own]
                first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                mass[at[first]] = np.logaddexp.reduceat(score[own] + mass[self.target[own]], first)
        return mass

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way to the end from each node: (index into nodes, edge), by node, then step."""
        owner, edges, alive = [], [], np.flatnonzero(~self.at_end[nodes])
        now = nodes[alive]
        while len(alive):
            keys = keys + _STEP
            draw = _uniform(keys[alive])
            low, high = self.first[now], self.first[now + 1]
            aim = self.sums[low] + draw * (self.sums[high] - self.sums[low])
            edge = low
            more = np.flatnonzero((aim >= self.sums[edge + 1]) & (edge + 1 < high))
            while len(more):
                edge[more] += 1
                more = more[(aim[more] >= self.sums[edge[more] + 1]) & (edge[more] + 1 < high[more])]
            owner.append(alive), edges.append(edge)
            now = self.target[edge]
            alive, now = alive[go := ~self.at_end[now]], now[go]
        if not owner:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(np.concatenate(owner), kind="stable")
        return np.concatenate(owner)[order], np.concatenate(edges)[order]

    def ids(self, edges: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of the edges in a row, how many each edge has): one for a piece, one a byte for a bare character."""
        found = self.piece[edges]
        bare = found < 0
        codes = -1 - found[bare]
        sizes = np.ones(len(found), np.int64)
        sizes[bare] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(found, sizes)
        ids[np.repeat(bare, sizes)] = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int64) + first_byte
        return ids, sizes


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _below(place: np.ndarray, limit: float, draw: np.ndarray) -> np.ndarray:
    """Gumbel values around `place`, given that they lie below `limit`."""
    return -np.logaddexp(-limit, -(place - np.log(-np.log(draw))))


class _Text:
    """The best-first search over one text's lattice."""

    def __init__(self, key: int, lattice: Lattice):
        self.key, self.lattice = key, lattice
        self.paths: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.values: list[np.ndarray] = []
        self.fixed: dict[tuple[int, int], list[int]] = {}

    def draws(self, salt: int, n: int) -> np.ndarray:
        base = np.uint64((self.key + (salt + 1) * 0xD6E8FEB86659FD93) % 2**64)
        return _uniform(mix(np.full(1, base)) + np.arange(n, dtype=np.uint64) * _STEP)

    def add(self, words: np.ndarray, edges: np.ndarray, value: float, since: int) -> None:
        """Take in a path that branches off at step `since`, with the regions its later steps open."""
        before = np.zeros(len(edges) + 1)
        np.cumsum(self.lattice.log_p[edges], out=before[1:])
        rest = 1 - self.lattice.p[edges]
        node = self.lattice.source[edges]
        single = self.lattice.first[node + 1] - self.lattice.first[node] == 1
        with np.errstate(divide="ignore"):
            place = before[:-1] + np.log(np.where(single, 0.0, np.maximum(rest, 1e-300)))
        regions = _below(place, value, self.draws(2 * len(self.paths), len(edges)))
        regions[:since] = -np.inf
        self.paths.append((words, edges, before))
        self.values.append(regions)

    def best(self) -> tuple[float, int, int]:
        tops = [(float(v.max(initial=-np.inf)), k) for k, v in enumerate(self.values)]
        value, path = max(tops, key=lambda t: (t[0], -t[1]))
        return value, path, int(self.values[path].argmax()) if value > -np.inf else -1

    def branch(self) -> tuple[np.ndarray, np.ndarray, float, int] | None:
        """Follow the best region one step: the new path up to there, its value and the step."""
        value, path, step = self.best()
        if step < 0:
            return None
        words, edges, before = self.paths[path]
        node = int(self.lattice.source[edges[step]])
        taken = self.fixed.setdefault((path, step), [int(edges[step])])
        options = np.setdiff1d(np.arange(self.lattice.first[node], self.lattice.first[node + 1]), taken)
        sums = np.cumsum(self.lattice.p[options])
        draw = self.draws(2 * len(self.paths) + 1, 2)
        edge = int(options[min(np.searchsorted(sums, draw[0] * sums[-1], "right"), len(options) - 1)])
        taken.append(edge)
        left = sums[-1] - self.lattice.p[edge] if len(options) > 1 else 0.0
        self.values[path][step] = _below(before[step] + np.log(left), value, draw[1]) if left > 0 else -np.inf
        return words[: step + 1], np.append(edges[:step], edge), value, step + 1


def _sample(lattice: Lattice, rows: np.ndarray, forms: np.ndarray, keys: np.ndarray, k: int) -> list[_Text]:
    texts = [_Text(int(key), lattice) for key in keys]
    starts = lattice.starts[forms]
    row = np.repeat(np.arange(len(keys)), np.diff(rows))
    place = (np.arange(len(forms)) - rows[row]).astype(np.uint64)
    heads = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64), None, 0) for i in range(len(keys))}
    for turn in range(k):
        nodes, words = [], []
        for i, (head_words, head, _, _) in heads.items():
            if len(head):
                nodes.append(lattice.target[head[-1:]])
                words.append(head_words[-1:])
            following = slice(int(head_words[-1]) + 1 if len(head) else rows[i], rows[i + 1])
            nodes.append(starts[following])
            words.append(np.arange(following.start, following.stop))
        if not nodes:
            break
        nodes, words = np.concatenate(nodes), np.concatenate(words)
        seeds = mix(keys[row[words]] + mix(np.full(1, turn + 1, np.uint64))) + place[words] * np.uint64(0x94D049BB133111EB)
        owner, edges = lattice.walk(nodes, mix(seeds))
        walked = words[owner]
        cuts = np.searchsorted(row[walked], np.arange(len(keys) + 1))
        for i, (head_words, head, value, since) in heads.items():
            own = slice(cuts[i], cuts[i + 1])
            if value is None:
                value = float(-np.log(-np.log(texts[i].draws(-2, 1)[0])))
            path = (np.concatenate((head_words, walked[own])), np.concatenate((head, edges[own]))) if since else (walked[own], edges[own])
            texts[i].add(*path, value, since)
        if turn + 1 < k:
            heads = {i: b for i in heads if (b := texts[i].branch())}
    return texts


def _result(ids: pa.Array, documents: pa.Array, texts: list[_Text], vocabulary: Vocabulary) -> pa.RecordBatch:
    row, sample, ways, log_prob, log_inclusion = [], [], [], [], []
    for i, text in enumerate(texts):
        limit = text.best()[0]
        for s, (_, edges, before) in enumerate(text.paths):
            gap = float(before[-1]) - limit
            row.append(i)
            sample.append(s)
            ways.append(edges)
            log_prob.append(float(before[-1]))
            log_inclusion.append(0.0 if gap > 30 else gap if gap < -30 else float(np.log(-np.expm1(-np.exp(gap)))))
    pieces, sizes = texts[0].lattice.ids(np.concatenate(ways), vocabulary.first_byte)
    ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(edges) for edges in ways]))]
    rows = pa.array(row, pa.int64())
    segmented = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32()))
    columns = [ids.take(rows), pa.array(sample, pa.int32()), segmented, pa.array(log_prob, pa.float64())]
    columns += [pa.array(log_inclusion, pa.float64()), pc.equal(vocabulary.decode(segmented), documents.take(rows))]
    return pa.RecordBatch.from_arrays(columns, ["id", "sample", "ids", "log_prob", "log_inclusion", "restored"])


_OUT = "id long, sample int, ids array<int>, log_prob double, log_inclusion double, restored boolean"


def sample_segmentations(
    docs: DataFrame, model_path: str, samples: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to `samples` different segmentations of every whole text: the id, sample, ids, log_prob, log_inclusion, restored.

    `restored` tells whether the ids decode to exactly the text. log_prob is the segmentation's probability among all of its text;
    log_inclusion the probability that it is drawn, given the best value left
    undrawn. A text with fewer segmentations gets all of them, with inclusion 1.
    Null and empty texts have the one empty segmentation. Rows that
    repeat an id and text get the same samples. Other columns are ignored.
    """

    def run(batches):
        reuse_freed()
        vocabulary = _vocabulary(model_path)
        for batch in batches:
            keys = np.asarray(batch["id"].fill_null(-1), np.int64).view(np.uint64)
            for start, part in text_slices(batch["text"], LATTICE_BYTES):
                rows, units = vocabulary.units(part)
                coded = units.dictionary_encode()
                lattice = Lattice(vocabulary, coded.dictionary.to_pylist())
                places = np.asarray(coded.indices, np.int64)
                first = 0
                while first < len(part):
                    last = max(first + 1, min(first + 500, int(np.searchsorted(rows, rows[first] + SEARCH_WORDS, "right")) - 1))
                    own = rows[first : last + 1]
                    ids = batch["id"].slice(start + first, last - first)
                    texts = _sample(lattice, own - own[0], places[own[0] : own[-1]], mix(keys[start + first : start + last]), samples)
                    yield _result(ids, part.slice(first, last - first), texts, vocabulary)
                    first = last

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(released(run), _OUT).withColumnRenamed("id", id_col)


def decode_segmentations(segmented: DataFrame, model_path: str) -> DataFrame:
    """`segmented` with a column `text`: its `ids` decoded."""

    def run(batches):
        vocabulary = _vocabulary(model_path)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = vocabulary.decode(part["ids"]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return segmented.mapInArrow(run, StructType([*segmented.schema.fields]).add("text", "string"))
