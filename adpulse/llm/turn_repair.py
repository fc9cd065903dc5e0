"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn. The turns of a conversation stream through one task in order, a
batch at a time. Four states (nothing yet, after a system, a user, an assistant
turn) carry the cheapest way to reach each of them, and each turn leaves four bytes
that say where those ways came from. Whole conversations are never held: the bytes
of long ones go to a scratch file and are read backwards at the end.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# The turn that may be inserted after each state, or that a turn may become there.
NEXT = (USER, USER, ASSISTANT, USER)
SOUND_PAIRS = ("su", "ua", "au")
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Bytes of ways back that a conversation holds in memory.
HELD_BYTES = 1 << 20
RESULT = (
    "conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, ``place`` (from 1) and ``fault`` of each turn, in order within its partition.

    The first fault that fits counts: blank (only white space), duplicate (role and
    text stood earlier in the conversation) or truncated (no sentence mark at the
    end). Turns are ordered by turn, null first, then role and text. A null role
    or text counts as one space.
    """
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # One shuffle by conversation serves both windows and the pass that follows.
    dealt = known.repartition("conv_id")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("repeated"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return dealt.withColumn("repeated", earlier).withColumn("fault", fault).withColumn("place", place).drop("repeated")


class WaysBack:
    """Four bytes a turn, one for each state; more than HELD_BYTES of them go to a scratch file."""

    def __init__(self):
        self.held, self.file = bytearray(), None

    def add(self, ways: bytes) -> None:
        self.held += ways
        if len(self.held) >= HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.write(self.held)
            self.held = bytearray()

    def backwards(self) -> Iterator[bytes]:
        """Blocks of whole turns, the last block first."""
        yield bytes(self.held)
        if self.file:
            with self.file:
                for at in range(self.file.tell() - HELD_BYTES, -1, -HELD_BYTES):
                    self.file.seek(at)
                    yield self.file.read(HELD_BYTES)


# What a byte of a way back means: the edits of one turn, and the state before them.
EDITS = (DELETE, INSERT + KEEP, INSERT + REROLE, KEEP, REROLE)


def _steps(initial: str) -> list[tuple[int, int, int, int, str | None]]:
    """For a turn with this role: (state before, state after, edits, cost, new role or None) of each way to keep it."""
    out = []
    for state in STATES:
        if state == EMPTY and initial == "s":
            out.append((state, SYSTEM, EDITS.index(KEEP), 0, None))
        for inserted in (False, True):
            at, cost = (NEXT[state], INSERT_COST) if inserted else (state, 0)
            after, before = NEXT[at], INSERT * inserted
            if NAMES[after][0] == initial:
                out.append((state, after, EDITS.index(before + KEEP), cost, None))
            out.append((state, after, EDITS.index(before + REROLE), cost + REROLE_COST, NAMES[after]))
    return out


STEPS = {initial: _steps(initial) for initial in ("s", "u", "a", "")}


class Repair:
    """The cheapest repair of one conversation, fed turn by turn.

    Equally cheap ways are told apart by their edits in ASCII order. After each
    turn a way ends with that turn's own letter, so none begins another one, and
    the order of the ways so far with the letters that follow decides for good.
    ``ways`` has, by state, cost, rank in that order and a running hash.
    """

    def __init__(self, conv_id):
        self.conv_id, self.back = conv_id, WaysBack()
        self.ways = {EMPTY: (0, 0, hashlib.sha256(), True)}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.before, self.turns = 0, None, []

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.before is not None and self.before + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.before = initial
        if fault:
            self.counts[fault] += 1
        if turn is not None:  # turns come in order: first, last and number of different ones
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns = [self.turns[0], turn, self.turns[2] + 1]

        found = {state: (cost + DELETE_COST, rank, DELETE, state, 0, None) for state, (cost, rank, *_) in self.ways.items()}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            for state, after, edits, cost, new_role in STEPS.get(initial, STEPS[""]):
                if state in self.ways:
                    way = (self.ways[state][0] + cost + extra, self.ways[state][1], EDITS[edits], state, edits, new_role)
                    if after not in found or way[:3] < found[after][:3]:
                        found[after] = way
        ranks = {state: k for k, state in enumerate(sorted(found, key=lambda s: found[s][1:3]))}
        ways, back = {}, bytearray(4)
        for state, (cost, _, _, source, edits, new_role) in found.items():
            digest, first = self.ways[source][2:]
            if edits:
                lines = [f"{NAMES[NEXT[source]]}:"] if EDITS[edits][0] == INSERT else []
                lines.append(f"{new_role or role}:{text}")
                digest, first = self._extended(digest, first, lines), False
            ways[state] = (cost, ranks[state], digest, first)
            back[state] = source << 4 | edits
        self.ways = ways
        self.back.add(back)

    @staticmethod
    def _extended(digest, first: bool, lines: list[str]):
        out = digest.copy()
        out.update((("" if first else "\n") + "\n".join(lines)).encode("utf-8", "replace"))
        return out

    def result(self) -> tuple:
        ends = []
        for state, (cost, rank, digest, first) in self.ways.items():
            lines, last = [], state
            while last not in (EMPTY, ASSISTANT):
                last = NEXT[last]
                lines.append(f"{NAMES[last]}:")
            ends.append((cost + INSERT_COST * len(lines), rank, INSERT * len(lines), state, self._extended(digest, first, lines) if lines else digest))
        cost, _, inserted, state, digest = min(ends, key=lambda x: x[:3])
        blocks = [inserted]
        for block in self.back.backwards():
            edits = []
            for at in range(len(block) - 4, -1, -4):
                way = block[at + state]
                edits.append(EDITS[way & 15])
                state = way >> 4
            blocks.append("".join(reversed(edits)))
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, cost, "".join(reversed(blocks)), digest.hexdigest())


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Keeping a turn costs nothing, giving it the role user or assistant 2, deleting
    it 3 and inserting an empty user or assistant turn 2; a truncated turn that
    stays adds 1, and blank and repeated ones must go. ``audit`` has the initials of
    the edits in order (K, R, D, I), the least in ASCII order of the cheapest.
    ``repaired_sha256`` is the hash of the repaired turns as role:text lines.

    Also returned: gaps (turn numbers missing between the first and the last),
    the turns with each fault (see :func:`turn_faults`) and illegal, the neighbours
    whose roles may not follow each other. One row per conversation; null is an id
    like others, null turns count as first, and an empty table gives no rows. A
    conversation is one stream, so one task reads it, in bounded memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turn_faults(turns).sortWithinPartitions("conv_id", "place")
    # As text, since numbers beside nulls would become floats.
    ordered = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in RESULT.split(", ")]
        current, done = None, []
        for frame in frames:
            for conv_id, turn, *rest in frame.itertuples(index=False, name=None):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.result())
                    current = Repair(conv_id)
                current.add(None if turn is None else int(turn), *rest)
            if done:
                yield pd.DataFrame(done, columns=columns)
                done = []
        if current:
            yield pd.DataFrame([current.result()], columns=columns)

    return ordered.mapInPandas(repair, RESULT.format("string")).withColumn("conv_id", F.col("conv_id").cast(kind))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0), role and text.

    ``repairs`` comes from :func:`find_repairs` over the same ``turns``.
    """
    edits = repairs.select("conv_id", F.posexplode(F.regexp_extract_all("audit", F.lit("I*[KRD]|I+$"), F.lit(0))).alias("place", "edit"))
    same = [F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")), F.col("e.place") + 1 == F.col("t.place")]
    joined = edits.alias("e").join(turn_faults(turns).alias("t"), same, "left").select("e.conv_id", "e.place", "edit", "role", "text")
    # Each letter but D makes a turn; its role follows from its number once a system turn is set apart.
    letters = joined.select("conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("letter", "edit")).where("edit <> 'D' AND edit <> ''")
    order = Window.partitionBy("conv_id").orderBy("place", "letter")
    numbered = letters.withColumn("turn", F.row_number().over(order) - 1).withColumn(
        "system", F.first(F.when((F.col("edit") == KEEP) & F.col("role").startswith("s"), 1).otherwise(0)).over(order)
    )
    role = F.when((F.col("turn") - F.col("system")) % 2 == 0, "user").otherwise("assistant")
    return numbered.select(
        "conv_id", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(role).alias("role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"),
    )
