"""The prefix tree and its list ranking against brute force, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from mirrorflow.llm import conversation_trie, list_ranking, turns

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(rows, extra=()):
    talks = defaultdict(list)
    for c, t, role, text, *_ in rows:
        talks[c].append((t is not None, t or 0, role or "", text or ""))
    talks = {c: [x[2:] for x in sorted(talks.get(c, []))] for c in {*talks, *extra} if c is not None}
    members = defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = {}
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ended = sorted(c for c in own if len(talks[c]) == len(node))
        out[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("short", [5, 10_000])
def test_tree_equals_brute_force(spark, short):
    r = random.Random(2)
    rows = [(c, t, r.choice(["user", "assistant", None]), r.choice(["é", "yes", "", None, "no"]), "clash") for c in range(60) for t in range(r.randrange(6))]
    rows += [(70 + c, t, "user", f"same {t}", "clash") for c in range(40) for t in range(3)]
    rows += [(7, None, "user", "x", ""), (7, None, "user", "x", ""), (None, 1, "user", "x", ""), (200, 5000, "user", "late", ""), (200, -3, "user", "early", "")]
    extra = spark.createDataFrame([(300,), (301,), (7,), (None,)], "conv_id long")
    found = conversation_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), extra, step=3, short=short).collect()
    want = brute_force(rows, (300, 301, 7))
    assert len(found) == len(want)
    assert {(x.conv_id, x.depth): tuple(x)[2:] for x in found} == want


def test_no_conversations(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation_is_numbered_across_blocks(spark):
    rows = [(1, k // 2, "user", str(k % 2), "") for k in range(5000)] + [(2, 9, "user", "x", "")]
    found = turns.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(4)).where("conv_id = 1").collect()
    assert {x.pos: (x.turn, x.text) for x in found} == {k + 1: (k // 2, str(k % 2)) for k in range(5000)}


def test_sums_along_shuffled_lists(spark):
    order = random.Random(1).sample(range(1000), 1000)
    following = {a: b for a, b in zip(order, order[1:]) if order.index(a) != 600}
    links = spark.createDataFrame([(i, following.get(i), i % 7) for i in order], "id long, next long, n long")
    found = {x.id: x.n for x in list_ranking.sums_to_end(links, ["n"], step=4, short=20).collect()}
    want, total = {}, 0
    for i in reversed(order):
        total = i % 7 + (total if i in following else 0)
        want[i] = total
    assert found == want
    with pytest.raises(Exception, match="circle"):
        list_ranking.sums_to_end(spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "id long, next long, n long"), ["n"]).collect()
