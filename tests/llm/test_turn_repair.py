"""All conversations here are made up for the tests."""

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np

from adpulse.llm import turn_repair
from adpulse.llm.turn_repair import apply_repairs, find_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _cheapest(rows):
    """Cost, edits and turns of the best of all repairs, tried one by one."""
    seen, options = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        own = [(3, "D", None)]
        if bare and (role, text) not in seen:
            extra = bare[-1] not in ".!?"
            own += [(extra, "K", (role, text)), *((2 + extra, "R", (r, text)) for r in ("user", "assistant"))]
        seen.add((role, text))
        options.append(own)
    added = [(0, "", [])] + [(2 * n, "I" * n, [(r, "") for r in names]) for n in (1, 2) for names in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for picked in itertools.product(*options):
        for between in itertools.product(added, repeat=len(rows) + 1):
            cost = sum(x[0] for x in picked) + sum(x[0] for x in between)
            if best and cost > best[0]:
                continue
            turns, edits = list(between[0][2]), between[0][1]
            for (_, letter, turn), (_, letters, more) in zip(picked, between[1:]):
                turns += ([turn] if turn else []) + more
                edits += letter + letters
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                best = min(best or (cost, edits, turns), (cost, edits, turns))
    return best


def _found(spark, rows):
    return find_repairs(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))


def test_repairs_are_the_cheapest_of_all(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "HELD_BYTES", 8)
    draw = np.random.Generator(np.random.PCG64(5))
    talks = {
        c: [(t, str(draw.choice(["user", "assistant", "system", "tool"], p=[0.4, 0.4, 0.1, 0.1])), str(draw.choice(["Hi.", "Yes!", "no end", " \n", f"{t}?"]))) for t in range(int(draw.integers(1, 4)))]
        for c in range(60)
    }
    turns = [(c, *row) for c, rows in talks.items() for row in rows]
    repairs = _found(spark, turns)
    found = {r["conv_id"]: r for r in repairs.collect()}
    applied = defaultdict(list)
    for r in apply_repairs(spark.createDataFrame([(*r, "x") for r in turns], SCHEMA), repairs).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(applied[r["conv_id"]])
        applied[r["conv_id"]].append((r["role"], r["text"]))
    for c, rows in talks.items():
        cost, edits, repaired = _cheapest(rows)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, edits), rows
        assert applied[c] == repaired
        assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_odd_rows(spark):
    assert _found(spark, []).collect() == []
    big = 2**60 + 1
    rows = [(None, 1, "user", "Hi."), (None, None, None, None), (big, 4, "user", "A."), (big, 9, "assistant", "B."), (big, 9, "assistant", "B.")]
    found = {r["conv_id"]: r for r in _found(spark, rows).collect()}
    assert set(found) == {None, big}
    assert (found[big]["gaps"], found[big]["duplicate"], found[big]["illegal"], found[big]["audit"]) == (4, 1, 1, "KKD")
    assert (found[None]["gaps"], found[None]["blank"], found[None]["audit"]) == (0, 1, "DKI")


def test_a_long_conversation_keeps_its_edits_on_disk(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "HELD_BYTES", 4096)
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(20_001)]
    (found,) = _found(spark, rows).collect()
    assert (found["cost"], found["audit"]) == (2, "K" * 20_001 + "I")
