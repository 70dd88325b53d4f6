"""Join of documents whose word-shingle sets have a Jaccard similarity over a threshold.

The join walks signature trees. A leaf is one document with its set size and a
1024-bit bitmap of its shingles; an inner node keeps the OR and the AND of its
leaves' bitmaps and their size range. Two nodes are followed only while the
largest overlap that any of their documents could have still reaches the
threshold. One tree over everything would compare every pair of top nodes, so
documents are first dealt into many small trees by min-hash keys:

1. Documents with equal sets form one class; only its first document goes on.
2. Each class gets `BANDS` keys of `ROWS` min-hashes. Classes that share a key
   meet in that key's tree, which finds the pairs that the bitmaps cannot rule
   out. At a similarity of 0.8 two sets miss each other in every tree with a
   probability under 1e-9, and less above it.
3. Classes connected by such pairs form a family. Each family's texts meet
   once, in a second tree whose surviving pairs are verified on whole sets.

Within a tree, pairs already known to be connected are skipped, so a group of n
near copies gives about n links and not n * n. A group too large for one task
is dealt into a grid of cells; every pair of parts meets in one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorflow.llm.components import connected_components
from mirrorflow.llm.memory import released
from mirrorflow.llm.words import mix, shingle_sets
from mirrorflow.session import write_and_read

ROWS, BANDS = 3, 32
WORDS64 = 16
LEAVES = 64
CELL_DOCUMENTS = 4096
CELL_BYTES = 16_000_000

_SEEDS = np.random.Generator(np.random.PCG64(77)).integers(1, 2**63, ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """1024-bit map of a shingle set, as 16 words."""
    bits = np.zeros(WORDS64 * 64, np.uint8)
    bits[(shingles >> np.uint64(54)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: the hash of ROWS min-hashes."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        np.minimum(least, (part[None, :] * _SEEDS[:, None]).min(axis=1), out=least)
    least = mix(least).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.T:
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + column)
    return keys


def _sketches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            sizes, sums, mixes, keys, maps = [], [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                mixes.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                keys.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
                maps.append(bitmap(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.int64()),
                    pa.array(mixes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(maps, pa.binary()),
                ],
                ["id", "n_shingles", "set_sum", "set_mix", "keys", "bits"],
            )

    return run


class Links:
    """Union-find over the rows of one tree that records the links that joined two groups."""

    def __init__(self, n: int):
        self.group = np.arange(n)
        self.members = {}
        self.found: list[tuple[int, int]] = []

    def join(self, i: int, j: int) -> None:
        a, b = int(self.group[i]), int(self.group[j])
        if a == b:
            return
        left, right = self.members.pop(a, [a]), self.members.pop(b, [b])
        if len(left) < len(right):
            a, left, right = b, right, left
        self.group[right] = a
        left.extend(right)
        self.members[a] = left
        self.found.append((i, j))


def tree_links(
    sizes: np.ndarray, bits: np.ndarray, percent: int, same: Callable[[int, int], bool] | None = None
) -> list[tuple[int, int]]:
    """Links of one signature tree that connect what any passing pair connects.

    `sizes` ascend. A pair passes if its bitmaps allow a Jaccard similarity of
    percent / 100 and `same`, if given, confirms it.
    """
    n = len(sizes)
    links = Links(n)
    firsts = np.arange(0, n, LEAVES)
    lasts = np.minimum(firsts + LEAVES, n)
    either = np.bitwise_or.reduceat(bits, firsts, axis=0)
    every = np.bitwise_and.reduceat(bits, firsts, axis=0)
    smallest, largest = sizes[firsts], sizes[lasts - 1]
    for x in range(len(firsts)):
        # the largest overlap that a document under x can have with one under each earlier node
        lost_x = np.bitwise_count(every[x] & ~either[: x + 1]).sum(axis=1, dtype=np.int64)
        lost_y = np.bitwise_count(every[: x + 1] & ~either[x]).sum(axis=1, dtype=np.int64)
        most = np.minimum(largest[x] - lost_x, largest[: x + 1] - lost_y)
        for y in np.flatnonzero(100 * most >= percent * smallest[x]).tolist():
            _compare(links, sizes, bits, percent, same, slice(firsts[x], lasts[x]), slice(firsts[y], lasts[y]))
    return links.found


def _compare(links, sizes, bits, percent, same, xs: slice, ys: slice) -> None:
    gx, gy = links.group[xs], links.group[ys]
    if (gx == gx[0]).all() and (gy == gx[0]).all():
        return
    apart = np.bitwise_count(bits[xs][:, None, :] ^ bits[ys][None, :, :]).sum(axis=2, dtype=np.int64)
    total = sizes[xs][:, None] + sizes[ys][None, :]
    # |A xor B| <= (|A| + |B|) * (1 - t) / (1 + t), and the bitmaps differ in no more bits than that
    fits = (apart * (100 + percent) <= total * (100 - percent)) & (gx[:, None] != gy[None, :])
    fits &= 100 * np.minimum(sizes[xs][:, None], sizes[ys][None, :]) >= percent * np.maximum(sizes[xs][:, None], sizes[ys][None, :])
    rows, columns = np.nonzero(fits)
    for k in np.argsort(apart[rows, columns], kind="stable").tolist():
        i, j = xs.start + int(rows[k]), ys.start + int(columns[k])
        if links.group[i] != links.group[j] and (same is None or same(i, j)):
            links.join(i, j)


def grid(members: DataFrame, parts) -> DataFrame:
    """Deal each group's rows into cells (low, high), so that all pairs of its parts meet in some cell."""
    return (
        members.withColumn("parts", parts)
        .withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("parts", "own", "other")
    )


def _cells(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole cells, with the first row of each cell, from rows sorted by cell."""
    held: list[pa.RecordBatch] = []

    def starts(table):
        if not len(table):
            return np.zeros(0, np.int64)
        new = np.zeros(len(table), bool)
        new[0] = True
        for name in by:
            v = table[name].to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if len(held) > 1 and all(batch[c][0] == held[0][c][0] and batch[c][-1] == held[0][c][0] for c in by):
            continue
        table = pa.Table.from_batches(held)
        first = starts(table)
        if len(first) > 1:
            yield table.slice(0, first[-1]), first[:-1]
            held = table.slice(first[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, starts(table)


def _pairs(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def _possible_links(percent: int):
    """Pairs of classes that share a key and that their bitmaps cannot rule out."""

    def run(batches):
        for table, first in _cells(batches, ["key", "low", "high"]):
            ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, WORDS64)
            counts = np.diff(np.r_[first, len(ids)])
            cell = np.repeat(np.arange(len(first)), counts)
            small = (counts <= 8)[cell]
            near: list[np.ndarray] = []
            for step in range(1, 8):  # all pairs of the many small cells at once
                i = np.flatnonzero(small[step:] & (cell[step:] == cell[:-step]))
                apart = np.bitwise_count(bits[i] ^ bits[i + step]).sum(axis=1, dtype=np.int64)
                keep = apart * (100 + percent) <= (sizes[i] + sizes[i + step]) * (100 - percent)
                near.append(np.stack([ids[i[keep]], ids[i[keep] + step]], axis=1))
            pairs = np.unique(np.concatenate(near), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            for c in np.flatnonzero(counts > 8).tolist():
                own = slice(first[c], first[c] + counts[c])
                yield _pairs(ids[own], tree_links(sizes[own], bits[own], percent))

    return run


def _verified_links(width: int, percent: int):
    """Links of each family, confirmed on the whole shingle sets."""

    def run(batches):
        for table, first in _cells(batches, ["family", "low", "high"]):
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(table)]):
                own = table.slice(a, b - a)
                sets = list(shingle_sets(own["text"], width))
                sizes = np.array([len(s) for s in sets], np.int64)
                order = np.argsort(sizes, kind="stable")
                sets, ids = [sets[k] for k in order], own["id"].to_numpy()[order]

                def same(i, j):
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

                bits = np.stack([bitmap(s) for s in sets])
                yield _pairs(ids, tree_links(sizes[order], bits, percent, same))

    return run


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents connected by a shingle-set similarity of at least percent / 100.

    Returns one row per input row: the id column, n_shingles, component_id (the
    smallest id reachable over links, the row's own included). Words are
    runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer than `width` words is one shingle. Null and wordless texts have no
    shingles and link with nothing. Rows that repeat an id are one document;
    rows with a null id get a null component and link nothing. Other columns of
    `docs` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = write_and_read(
        texts.mapInArrow(
            _sketches(width), "id long, n_shingles long, set_sum long, set_mix long, keys array<long>, bits binary"
        ),
        "jaccard_sketches",
    )
    same_set = ["n_shingles", "set_sum", "set_mix"]
    classes = write_and_read(
        sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("first_id")).where("first_id is not null"),
        "jaccard_classes",
    )
    firsts = write_and_read(
        sketches.join(classes.withColumnRenamed("first_id", "id"), [*same_set, "id"], "left_semi").dropDuplicates(
            ["id", *same_set]
        ),
        "jaccard_firsts",
    )
    keyed = firsts.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keyed.join(shared, "key").join(firsts.select("id", "n_shingles", "bits"), "id")
    possible = (
        grid(members, F.ceil(F.col("n") / CELL_DOCUMENTS))
        .select("key", "low", "high", "id", "n_shingles", "bits")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "n_shingles")
        .mapInArrow(released(_possible_links(percent)), "a long, b long")
        .distinct()
    )
    families = connected_components(possible).withColumnRenamed("component", "family")
    family_of = families.unionByName(families.select(F.col("family").alias("node"), "family")).distinct()
    family_texts = write_and_read(
        texts.join(family_of.withColumnRenamed("node", "id"), "id"), "jaccard_family_texts"
    )
    volume = family_texts.groupBy("family").agg(F.sum(F.octet_length("text")).alias("bytes"))
    links = (
        grid(family_texts.join(volume, "family"), F.ceil(F.greatest("bytes", F.lit(1)) / CELL_BYTES))
        .select("family", "low", "high", "id", "text")
        .repartition("family", "low", "high")
        .sortWithinPartitions("family", "low", "high")
        .mapInArrow(released(_verified_links(width, percent)), "a long, b long")
    )
    components = connected_components(links)
    joined = classes.join(components, classes.first_id == components.node, "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component")
    )
    labels = write_and_read(joined, "jaccard_labels")
    return (
        sketches.select("id", *same_set)
        .join(labels, same_set, "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
    )
