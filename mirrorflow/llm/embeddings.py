"""Near-duplicate vectors by cosine, found with navigable small-world graphs.

Vectors compare only within a label. Each label is dealt into shards that fit
a task's memory; a shard builds a hierarchical graph over its own vectors and
answers the queries of all vectors of the label, streamed past it. A beam that
comes back full of links is widened for that query. Each shard also audits its
answers against brute force, for its own vectors and for each batch of guests,
and widens all beams until the audit passes. Links are verified in double
precision. A vector's links are counted where they are found; what leaves the
shard is that count and one link into each group, enough for the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorflow.llm.components import connected_components
from mirrorflow.llm.memory import released
from mirrorflow.session import write_and_read

SHARD_BYTES = 64_000_000
GRAPH_BYTES = 400  # links of one vector in all layers
DEGREE = 16
BEAM = 32
OWN_BEAM = 16  # a search that begins at the vector itself has its neighbours at hand
BATCH = 256
AUDITED = 64
AUDIT_RECALL = 0.98
SLACK = 1e-4


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors; a batch of searches advances together."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors
        n = len(vectors)
        chance = np.random.Generator(np.random.PCG64(seed)).random(n)
        self.order = np.argsort(chance, kind="stable")  # the first of them form the upper layers
        self.layers: list[tuple[int, np.ndarray]] = []
        size = n
        sizes = [n]
        while size > 4 * DEGREE:
            size //= DEGREE
            sizes.append(size)
        for size in reversed(sizes):
            self._grow(size)

    def _grow(self, size: int) -> None:
        """Add a layer of the first `size` vectors of the order, in batches that search what stands so far."""
        links = np.full((len(self.vectors), 2 * DEGREE), -1, np.int32)
        done = 0
        while done < size:
            new = self.order[done : min(size, done + max(BATCH, 0))]
            near = new[np.argsort(-(self.vectors[new] @ self.vectors[new].T), axis=1)[:, : BEAM + 1]]
            if done:
                found, _ = self._search(self.vectors[new], links, self._enter(self.vectors[new], done), BEAM)
                near = np.concatenate([near, found], axis=1)
            self._connect(links, new, near)
            done += len(new)
        self.layers.append((size, links))

    def _enter(self, queries: np.ndarray, built: int) -> np.ndarray:
        """Entry points from the layers above; a layer's first vector if there is none yet."""
        at = np.full((len(queries), 1), self.order[0], np.int64)
        for size, links in self.layers:
            if size <= built:
                at = self._search(queries, links, at, 4)[0][:, :4]
        return at

    def _connect(self, links: np.ndarray, new: np.ndarray, near: np.ndarray) -> None:
        chosen = self._spread(new, near, DEGREE)
        links[new, :DEGREE] = chosen
        source, target = np.repeat(new, DEGREE), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        proposals = np.full((len(nodes), min(int(count.max()), 4 * DEGREE) if len(nodes) else 0), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, count)
        fits = place < proposals.shape[1]
        proposals[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[fits]
        for start in range(0, len(nodes), BATCH):
            own = nodes[start : start + BATCH]
            links[own] = self._spread(own, np.concatenate([links[own], proposals[start : start + BATCH]], axis=1), 2 * DEGREE)

    def _spread(self, nodes: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """Up to `keep` neighbours of each node, nearest first, that no chosen neighbour is closer to; the rest fill up."""
        near = np.sort(near, axis=1)
        sims = np.einsum("bcd,bd->bc", self.vectors[near], self.vectors[nodes])
        sims[(near < 0) | (near == nodes[:, None])] = -np.inf
        sims[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
        order = np.argsort(-sims, axis=1, kind="stable")[:, : BEAM + DEGREE]
        near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
        around = self.vectors[near]
        between = around @ around.transpose(0, 2, 1)
        rank = np.where(np.isfinite(sims), 0.0, np.inf)
        covered = np.full(sims.shape, -np.inf)
        for c in range(near.shape[1]):
            good = np.isfinite(sims[:, c]) & (covered[:, c] < sims[:, c])
            covered = np.where(good[:, None], np.maximum(covered, between[:, c]), covered)
            rank[:, c] += ~good
        order = np.argsort(rank, axis=1, kind="stable")[:, :keep]
        out = np.full((len(nodes), keep), -1, np.int64)
        picked = np.take_along_axis(near, order, 1)
        out[:, : picked.shape[1]] = np.where(np.isfinite(np.take_along_axis(rank, order, 1)), picked, -1)
        return out

    def _search(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the best `beam` vectors met by each query, -1 where fewer were met."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        ids = np.full((len(queries), beam + entry.shape[1]), -1, np.int64)
        sims = np.full(ids.shape, -np.inf, np.float32)
        ids[:, : entry.shape[1]] = entry
        for c in range(entry.shape[1]):
            fresh = ~seen[rows[:, 0], entry[:, c]]
            seen[rows[:, 0], entry[:, c]] = True
            sims[:, c] = np.where(fresh, np.einsum("bd,bd->b", self.vectors[entry[:, c]], queries), -np.inf)
        opened = np.zeros(ids.shape, bool)
        alive = rows[:, 0]
        while len(alive):
            waiting = np.where(opened[alive], -np.inf, sims[alive])
            best = waiting.argmax(axis=1)
            alive, best = alive[go := np.isfinite(waiting[np.arange(len(alive)), best])], best[go]
            if not len(alive):
                break
            opened[alive, best] = True
            near = links[ids[alive, best]]
            fresh = ~seen[alive[:, None], near]
            seen[alive[:, None], near] = True
            row, k = np.nonzero(fresh)  # most neighbours have been met before
            score = np.full(near.shape, -np.inf, np.float32)
            score[row, k] = np.einsum("nd,nd->n", self.vectors[near[row, k]], queries[alive[row]])
            all_ids = np.concatenate([ids[alive], near], axis=1)
            all_sims = np.concatenate([sims[alive], score], axis=1)
            all_open = np.concatenate([opened[alive], np.zeros(near.shape, bool)], axis=1)
            top = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[alive, :beam], ids[alive, beam:] = np.take_along_axis(all_ids, top, 1), -1
            sims[alive, :beam], sims[alive, beam:] = np.take_along_axis(all_sims, top, 1), -np.inf
            opened[alive, :beam] = np.take_along_axis(all_open, top, 1)
        order = np.argsort(-sims, axis=1, kind="stable")[:, :beam]
        sims = np.take_along_axis(sims, order, 1)
        return np.where(np.isfinite(sims), np.take_along_axis(ids, order, 1), -1), sims

    def _scans(self, beam: int) -> bool:
        """Whether a search would move more entries in its beam than there are vectors; comparing them all then costs less."""
        return beam * (beam + 2 * DEGREE) >= len(self.vectors)

    def within(self, queries: np.ndarray, least: float, beam: int, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs with a similarity of at least `least`; full beams are widened.

        A search begins at the vector that `start` names for its query, or comes down from the upper layers.
        """
        found, left = [], np.arange(len(queries))
        while len(left):
            if self._scans(beam):
                q, v = np.nonzero(queries[left] @ self.vectors.T >= least)
                found.append((left[q], v))
                break
            entry = self._enter(queries[left], len(self.vectors)) if start is None else start[left, None]
            ids, sims = self._search(queries[left], self.layers[-1][1], entry, beam)
            full = sims[:, -1] >= least
            q, k = np.nonzero((sims >= least) & ~full[:, None])
            found.append((left[q], ids[q, k]))
            left, beam = left[full], beam * 2
        return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))

    def audited_beam(self, queries: np.ndarray, least: float, beam: int, start: np.ndarray | None = None) -> int:
        """`beam`, doubled until the links of the average query agree with brute force."""
        true = (queries @ self.vectors.T >= least).sum(axis=1)
        while not self._scans(beam):
            found = np.bincount(self.within(queries, least, beam, start)[0], minlength=len(queries))
            if (found[true > 1] / true[true > 1]).sum() >= AUDIT_RECALL * (true > 1).sum():
                break
            beam *= 2
        return beam


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root`, which names the first member of each one's group, after the groups of a[i] and b[i] became one."""
    while len(a):
        a, b = root[a], root[b]
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root = root[root]
    return root


class Shard:
    """The vectors of a shard in ascending order of id, their graph, and the groups that their links form."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float):
        self.ids, self.copies, self.unit, self.least = ids, copies, _unit(vectors), least
        self.root = np.arange(len(ids))
        self.graph = SmallWorld(self.unit.astype(np.float32))

    def _linked(self, unit: np.ndarray, beam: int, start: np.ndarray | None = None):
        q, v = self.graph.within(unit.astype(np.float32), self.least - SLACK, beam, start)
        exact = np.einsum("ij,ij->i", unit[q], self.unit[v]) >= self.least
        return q[exact], v[exact]

    def own_links(self) -> pa.RecordBatch:
        """(id, others, near): how many vectors each one links with, and the first of its group."""
        sample = np.arange(0, len(self.ids), max(1, len(self.ids) // AUDITED))
        beam = self.graph.audited_beam(self.unit[sample].astype(np.float32), self.least - SLACK, OWN_BEAM, sample)
        others = np.zeros(len(self.ids), np.int64)
        for first in range(0, len(self.ids), BATCH):
            place = np.arange(first, min(first + BATCH, len(self.ids)))
            q, v = self._linked(self.unit[place], beam, place)
            q, v = q[place[q] != v], v[place[q] != v]
            np.add.at(others, place[q], self.copies[v])
            self.root = _join_roots(self.root, place[q], v)
        linked = np.flatnonzero(others)
        return _found(self.ids[linked], others[linked], self.ids[self.root[linked]])

    def guest_links(self, ids: np.ndarray, vectors: np.ndarray):
        """The same for vectors of other shards, with one row for each group that a vector links with."""
        unit = _unit(vectors)
        beam = self.graph.audited_beam(unit[:: max(1, len(ids) // AUDITED)].astype(np.float32), self.least - SLACK, BEAM)
        for first in range(0, len(ids), BATCH):
            q, v = self._linked(unit[first : first + BATCH], beam)
            pairs, of = np.unique(q * len(self.ids) + self.root[v], return_inverse=True)
            others = np.zeros(len(pairs), np.int64)
            np.add.at(others, of, self.copies[v])
            yield _found(ids[first + pairs // len(self.ids)], others, self.ids[pairs % len(self.ids)])


def _found(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "others", "near"])


def _shard_links(least: float):
    """Links of a shard's vectors, then of all guests that pass it; rows come by shard, its own vectors first, by id."""

    def columns(batch):
        vectors = np.asarray(batch["vector"].flatten(), np.float64).reshape(len(batch), -1)
        return batch["id"].to_numpy(), batch["copies"].to_numpy(), vectors

    def run(batches):
        members, shard, place = [], None, None

        def settle():
            ids, copies, vectors = (np.concatenate(c) for c in zip(*members))
            members.clear()
            return Shard(ids, copies, vectors, least)

        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("group", "shard", "visits")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                group, number, visits = keys[a].tolist()
                if members and (visits or place != (group, number)):
                    shard = settle()
                    yield shard.own_links()
                if place != (group, number):
                    shard, place = None, (group, number)
                if not visits:
                    members.append(columns(batch.slice(a, b - a)))
                elif shard is not None:  # a shard without vectors of its own has no links
                    ids, _, vectors = columns(batch.slice(a, b - a))
                    yield from shard.guest_links(ids, vectors)
        if members:
            yield settle().own_links()

    return run


def similar_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The id, n_links, component_id and kept of every row.

    Rows link when their labels are equal and not null and their cosine is at
    least `least`. Vectors that are null, empty, zero, or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths. component_id is the smallest id reachable over links; kept marks
    the row that carries it. Equal vectors are searched for once and counted as
    often as they occur. A task holds one shard of about `shard_bytes`. Other
    columns are ignored.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    digest = F.when(F.coalesce(valid, F.lit(False)), F.sha2(F.to_json(F.struct("label", "vector")), 256))
    rows = write_and_read(rows.withColumn("digest", digest), "vectors")
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = write_and_read(classes, "vector_classes")
    firsts = rows.join(classes, ["digest", "id"]).dropDuplicates(["digest"])
    firsts = write_and_read(firsts.withColumn("group", F.xxhash64("label", F.size("vector"))), "first_vectors")
    bytes_held = F.sum(F.size("vector") * 20 + GRAPH_BYTES)
    shards = firsts.groupBy("group").agg(F.ceil(bytes_held / shard_bytes).alias("shards"))
    queries = (
        firsts.join(F.broadcast(shards) if shards.count() < 100_000 else shards, "group")
        .withColumn("home", F.pmod(F.xxhash64("id"), "shards"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
        .select("group", "shard", (F.col("home") != F.col("shard")).alias("visits"), "id", "copies", "vector")
    )
    found = (
        queries.repartition("group", "shard")
        .sortWithinPartitions("group", "shard", "visits", "id")
        .mapInArrow(released(_shard_links(least)), "id long, others long, near long")
    )
    links = write_and_read(found, "vector_links")
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "id")
    labels = write_and_read(
        classes.join(others, "id", "left")
        .join(components, "id", "left")
        .select(
            "digest",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector_labels",
    )
    return rows.select("id", "digest").join(labels, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
