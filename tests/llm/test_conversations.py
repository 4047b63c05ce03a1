"""Repairs of conversations against a search of all edits. All turns here are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from defectlens.llm import conversations as c

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and edits of the best repair, trying every edit at every turn."""

    @lru_cache(None)
    def rest(i, state, added):
        found = [(0, "")] if i == len(turns) and state in ("", "a") else []
        ways = [(5, "I", (i, new, added + 1)) for new in AFTER[state] if new != "s" and added < 2]
        if i < len(turns):
            ways.append((2, "D", (i + 1, state, 0)))
            extra = 5 if turns[i].isupper() else 0
            if turns[i] != "-":
                ways += [(extra + (turns[i].lower() != new), "K" if turns[i].lower() == new else "R", (i + 1, new, 0)) for new in AFTER[state] if new != "s" or turns[i].lower() == "s"]
        for cost, edit, at in ways:
            if best := rest(*at):
                found.append((cost + best[0], edit + best[1]))
        return min(found, default=None)

    return rest(0, "", 0)


@pytest.mark.parametrize("piece", [1, 2, 3, 32])
def test_pieces_give_the_cheapest_repair(piece):
    rng = random.Random(piece)
    for _ in range(400):
        turns = "".join(rng.choice("suauauUASx-") for _ in range(rng.randint(1, 9)))
        cuts = [turns[i : i + piece] for i in range(0, len(turns), piece)]
        pieces = [{s: c.repairs(t, s, i == len(cuts) - 1) for s in (c.STATES if i else ("",))} for i, t in enumerate(cuts)]
        assert "".join(edits for _, edits in c.way_through(pieces)) == cheapest(turns)[1], turns


def report(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    return {r.conv_id: tuple(r)[1:] for r in c.repair_report(c.repaired(df)).collect()}


def test_report(spark):
    good = [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")]
    cases = {
        1: (good, (0, 0, 0, 0, 0, 0, "KKK"), "system:Be kind.\nuser:Hi?\nassistant:Hello."),
        2: ([*good, (2, "assistant", "Hello."), (5, "user", " \t")], (2, 1, 1, 0, 1, 4, "KKKDD"), "system:Be kind.\nuser:Hi?\nassistant:Hello."),
        3: ([(None, None, None), (None, "user", "What now"), (7, "user", "Yes.")], (0, 1, 0, 1, 2, 6, "DDD"), ""),
        4: ([(1, "user", "Who?"), (2, "user", "Me."), (3, "user", "So?"), (4, "assistant", "x" * 200_000 + ".")], (0, 0, 0, 0, 2, 1, "KRKK"), "user:Who?\nassistant:Me.\nuser:So?\nassistant:" + "x" * 200_000 + "."),
    }
    got = report(spark, [(k, *turn, "mine") for k, (turns, *_) in cases.items() for turn in turns])
    assert got == {k: (*numbers, sha256(text.encode()).hexdigest()) for k, (_, numbers, text) in cases.items()}
    assert report(spark, []) == {}


def test_long_conversation(spark):
    """One conversation holds nearly all turns and is repaired in many pieces."""
    rng = random.Random(3)
    roles = [rng.choice(["user", "assistant", "assistant"] if i % 2 else ["user", "user", "assistant"]) for i in range(150)]
    rows = [(1, i, role, f"{i}.", None) for i, role in enumerate(roles)] + [(2, 0, "user", "Hi.", None)]
    got = report(spark, rows)
    assert got[1][5:7] == cheapest("".join(r[0] for r in roles))
    assert got[2][5:7] == (2, "D")
