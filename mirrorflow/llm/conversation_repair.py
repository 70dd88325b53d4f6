"""Cheapest repair of damaged conversations.

A well-formed conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Faults in turns and gaps in the order of roles are mended
by keeping, re-roling, deleting and inserting turns, at the lowest total cost.

The edits form a lattice: a point says how many turns are dealt with and which role came
last. Two Dijkstra searches, one from each end, meet in the middle; every crossing of
least cost is finished, and of all cheapest edit lists the first in ASCII order wins.
A conversation is searched in blocks of turns, whose ends pass on what the rest costs,
so memory stays bounded however long it is.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorflow.llm.turns import BLOCK_BITS, EMPTY_SHA256, digest_groups, number_turns
from mirrorflow.session import write_and_read

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last is for a truncated turn that stays
SEARCHED_TURNS = 2_000
BLANK = r"\A[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# A turn's code: its role's initial (x: none that may stay) as it is if the turn is sound,
# in capitals if truncated, and as a digit if it must go.
MUST_GO = dict(zip("suax", "0123"))


def _moves(code: str) -> list[tuple[str, int, int, int]]:
    """(edit, cost, role before, role after) of every edit that uses up a turn."""
    moves = [("D", DELETE, q, q) for q in NEXT]
    if code.isdigit():
        return moves
    extra = TRUNCATED if code.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
    moves += [("K", extra, q, role) for q in NEXT if role == (SYSTEM if q == START and role == SYSTEM else NEXT[q])]
    return moves + [("R", REROLE + extra, q, NEXT[q]) for q in NEXT]


MOVES = {code: _moves(code) for code in "suaxSUAX0123"}


def _search(codes: str, start: int, rest: dict[int, int], last: bool) -> tuple[int, str, int] | None:
    """(cost, edits, final role) from role `start` over `codes`; `rest` is what each final role costs from there on.

    Turns are inserted after the last code only if `last`.
    """
    n = len(codes)
    inserts = [("I", INSERT, q, r) for q, r in NEXT.items()]

    def onward(i, q):
        if i < n:
            yield from ((e, w, (i + 1, r)) for e, w, p, r in MOVES[codes[i]] if p == q)
        if i < n or last:
            yield "I", INSERT, (i, NEXT[q])

    def back(i, r):
        if i:
            yield from ((w, (i - 1, p)) for _, w, p, q in MOVES[codes[i - 1]] if q == r)
        if i < n or last:
            yield from ((w, (i, p)) for _, w, p, q in inserts if q == r)

    ahead, behind = {}, {}  # settled points and their cost from the start and to the end
    fronts = [(0, (0, start))], [(w, (n, q)) for q, w in rest.items()]
    heapq.heapify(fronts[1])
    seen = {(0, start): 0}, {(n, q): w for q, w in rest.items()}
    best = min((w for q, w in rest.items() if not n and q == start), default=None)
    while fronts[0] and fronts[1] and (best is None or fronts[0][0][0] + fronts[1][0][0] <= best):
        side = int(fronts[1][0][0] < fronts[0][0][0])
        settled, other = (behind, seen[0]) if side else (ahead, seen[1])
        cost, point = heapq.heappop(fronts[side])
        if point in settled:
            continue
        settled[point] = cost
        for w, to in back(*point) if side else ((w, to) for _, w, to in onward(*point)):
            if cost + w < seen[side].get(to, cost + w + 1):
                seen[side][to] = cost + w
                heapq.heappush(fronts[side], (cost + w, to))
            if to in other and (best is None or cost + w + other[to] < best):
                best = cost + w + other[to]
    if best is None:
        return None
    useful = {
        p for p, c in ahead.items()
        if (p[0] == n and rest.get(p[1]) == best - c) or any(behind.get(to) == best - c - w for _, w, to in onward(*p))
    }
    open_points = list(useful)
    while open_points:
        point = open_points.pop()
        for w, p in back(*point):
            if p not in useful and ahead.get(p) == ahead[point] - w:
                useful.add(p)
                open_points.append(p)
    edits, point, spent = [], (0, start), 0
    while point[0] < n or rest.get(point[1]) != best - spent:
        edit, w, point = min((e, w, to) for e, w, to in onward(*point) if behind.get(to) == best - spent - w or (to in useful and ahead[to] == spent + w))
        edits.append(edit)
        spent += w
    return best, "".join(edits), point[1]


def cheapest_edits(codes: str, block: int = SEARCHED_TURNS) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair: K keep, R re-role, D delete, I insert; the first in ASCII order of those."""
    blocks = [codes[k : k + block] for k in range(0, len(codes), block)] or [""]
    rests = [{START: 0, ASSISTANT: 0}]
    for k in range(len(blocks) - 1, 0, -1):
        found = {q: _search(blocks[k], q, rests[-1], k == len(blocks) - 1) for q in NEXT}
        rests.append({q: f[0] for q, f in found.items() if f})
    edits, role, cost = [], START, None
    for k, (part, rest) in enumerate(zip(blocks, reversed(rests))):
        total, own, role = _search(part, role, rest, k == len(blocks) - 1)
        cost = total if cost is None else cost
        edits.append(own)
    return cost, "".join(edits)


@lru_cache(maxsize=20_000)
def remembered_edits(codes: str) -> tuple[int, str]:
    """cheapest_edits for short conversations, many of which have the same codes."""
    return cheapest_edits(codes)


def _coded(turns: DataFrame) -> DataFrame:
    """Numbered turns with their first fault (blank, duplicate, truncated or null) and code."""
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("pos")
    rows = turns.select(
        "conv_id", "pos", "role", F.sha2("text", 256).alias("digest"), F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(FINISHED).alias("finished")
    ).withColumn("repeated", F.row_number().over(same) > 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("repeated"), "duplicate").when(~F.col("finished"), "truncated")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, *map("".join, zip(*MUST_GO.items()))))
    code = code.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return rows.withColumn("fault", fault).select("conv_id", "pos", "fault", code.alias("code"))


def _in_order(column: str) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", column))), lambda x: x[column]), "")


def review_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in `turns` (as number_turns returns them, stored).

    One row per conv_id: `gaps` (turn numbers missing between the least and the greatest),
    `blank`, `duplicate` and `truncated` (turns by their first fault: no visible character,
    role and text as in an earlier turn, no end of a sentence), `illegal` (neighbours whose
    roles may not follow each other), `cost` and `audit` (one letter per edit, see
    cheapest_edits). A role counts by its first letter; a turn of another role than
    system, user or assistant cannot stay as it is. `conversations` (conv_id) adds
    those without any turn, which need no repair.
    """
    gaps = turns.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    faults = ["blank", "duplicate", "truncated"]
    parts = _coded(turns).withColumn("at", F.col("pos")).groupBy("conv_id", F.shiftright("pos", BLOCK_BITS).alias("part")).agg(
        _in_order("code").alias("code"), *[F.count_if(F.col("fault") == f).alias(f) for f in faults]
    )
    whole = parts.withColumn("at", F.col("part")).groupBy("conv_id").agg(_in_order("code").alias("code"), *[F.sum(f).alias(f) for f in faults])

    def solve(batches):
        plain = str.maketrans("0123", "suax")
        for batch in batches:
            found = []
            for codes in batch["code"].to_pylist():
                initials = codes.translate(plain).lower()
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
                repair = remembered_edits if len(codes) <= SEARCHED_TURNS else cheapest_edits
                found.append((illegal, *repair(codes)))
            illegal, cost, audit = zip(*found) if found else ((), (), ())
            columns = [pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())]
            kept = [batch[c] for c in ("conv_id", *faults)]
            yield pa.RecordBatch.from_arrays([*kept, *columns], ["conv_id", *faults, "illegal", "cost", "audit"])

    numbers = [*faults, "illegal", "cost"]
    solved = whole.mapInArrow(solve, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    found = solved.join(gaps, "conv_id").select("conv_id", "gaps", *numbers, "audit")
    if conversations is None:
        return found
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return every.join(found, "conv_id", "left").fillna(0, ["gaps", *numbers]).fillna("", ["audit"])


def repair_conversations(turns: DataFrame, review: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, pos, role and text; `turns` and `review` as above.

    Inserted turns have an empty text. Conversations that end up empty have no rows.
    """

    def outcome(batches):
        for batch in batches:
            for conv, audit in zip(batch["conv_id"].to_pylist(), batch["audit"].to_pylist()):
                edits = np.frombuffer(audit.encode(), np.uint8)
                stays = edits != ord("D")
                source, edits = np.cumsum(edits != ord("I"))[stays], edits[stays]
                pos = np.arange(1, len(edits) + 1)
                # turns other than a system turn come in pairs, so an odd number starts with one
                role = np.where((pos - len(edits) % 2) % 2 == 1, "user", "assistant")
                kept, new = edits == ord("K"), edits == ord("I")
                columns = [np.full(len(pos), conv), pos, pa.array(source, mask=new), pa.array(role.tolist(), pa.string(), mask=kept)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv_id", "pos", "source", "new_role"])

    edits = review.select("conv_id", "audit").mapInArrow(outcome, "conv_id long, pos long, source long, new_role string")
    sources = turns.select("conv_id", F.col("pos").alias("source"), "role", "text")
    return edits.join(sources, ["conv_id", "source"], "left").select(
        "conv_id", "pos", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """review_conversations of raw turns (conv_id, turn, role, text), with a digest of each repaired conversation.

    `repaired_sha256` covers the repaired turns as lines "role:text".
    """
    numbered = write_and_read(number_turns(turns), "numbered_turns")
    review = write_and_read(review_conversations(numbered, conversations), "conversation_review")
    lines = repair_conversations(numbered, review).select("conv_id", "pos", F.concat_ws(":", "role", "text").alias("line"))
    digests = digest_groups(lines, ["conv_id"], ["pos"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    return review.join(digests, "conv_id", "left").fillna(EMPTY_SHA256, ["repaired_sha256"])
