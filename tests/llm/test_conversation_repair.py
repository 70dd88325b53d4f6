"""Conversation repair against an exhaustive search, on made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from mirrorflow.llm.conversation_repair import cheapest_edits, repair_report

COSTS = {"s": 0, "u": 0, "a": 0, "S": 5, "U": 5, "A": 5, "x": 0, "X": 5}


def exhaustive(codes):
    """All edit lists up to two turns in a row inserted, least by (cost, letters)."""
    layer = {"": (0, "")}
    for code in [*codes, None]:
        grown = dict(layer)
        for _ in range(2):  # inserts before this turn
            for roles, (c, e) in list(grown.items()):
                for r in "ua":
                    better(grown, roles + r, (c + 5, e + "I"))
        layer = {}
        for roles, (c, e) in grown.items():
            if code is None:
                better(layer, roles, (c, e))
                continue
            better(layer, roles, (c + 2, e + "D"))
            if not code.isdigit():
                better(layer, roles + code.lower(), (c + COSTS[code], e + "K"))
                for r in "ua":
                    better(layer, roles + r, (c + 1 + COSTS[code], e + "R"))
        layer = {r: v for r, v in layer.items() if re.fullmatch("(s?(ua)*u?)?", r)}
    return min(v for r, v in layer.items() if re.fullmatch("(s?(ua)+)?", r))


def better(options, roles, found):
    if roles not in options or found < options[roles]:
        options[roles] = found


@pytest.mark.parametrize("block", [1, 2, 2000])
def test_edits_are_the_cheapest_and_first(block):
    every = ["".join(c) for n in range(4) for c in itertools.product("suaxSUA01", repeat=n)]
    r = random.Random(5)
    every += ["".join(r.choices("suauauaxSUA0123", k=r.randrange(4, 12))) for _ in range(400)]
    assert {c: cheapest_edits(c, block) for c in every} == {c: exhaustive(c) for c in every}


def test_long_conversations_end():
    assert cheapest_edits("s" + "ua" * 9_000) == (0, "K" * 18_001)


def test_report_on_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hello?"), (2, 3, "user", "Hello?"), (2, 4, "assistant", " \n"), (2, 5, "assistant", "No end"),
        (3, None, None, "Who?"), (3, None, "tool", None), (None, 1, "user", "Lost."), (5, 1, "user", "Next line\x85"), (6, 1, "user", "Yes.\x85"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    every = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 6, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, every).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 8, "DDDD", sha()),
        3: (0, 1, 0, 0, 1, 4, "DD", sha()),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
        5: (0, 0, 0, 1, 0, 2, "D", sha()),
        6: (0, 0, 0, 1, 0, 2, "D", sha()),
    }
    assert repair_report(turns.limit(0)).count() == 0
