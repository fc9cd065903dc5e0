"""Best-fit packing of documents into training sequences of a fixed length.

A packing depends on the documents' lengths alone, and there are no more
different lengths than tokens in a sequence. So the corpus is counted by length
with Spark, the counts are packed, and every piece then looks up its place by
its length and its rank among the pieces of that length. Work and memory of the
packing step are the same for a thousand documents and for a trillion.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored
from adpulse.llm.tokens import token_pieces

CAPACITY = 4096
# Pieces of one length are ranked in so many separate groups.
RANK_GROUPS = 256


class Runs:
    """Where runs of equally long pieces lie.

    A run puts the pieces of ranks ``rank``, ``rank + 1``, ... of one length into
    the sequences from ``bin`` on, ``each`` in a sequence, from ``offset`` on.
    """

    def __init__(self):
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.used: dict[int, int] = {}

    def place(self, length: int, count: int, first_bin: int, each: int, offset: int) -> None:
        rank = self.used.get(length, 0)
        self.rows.append((length, rank, first_bin, each, offset))
        self.used[length] = rank + count


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, rank, bin, each, offset) that pack ``counts[length]`` pieces of each length.

    At most two pieces above a third of the capacity fit a sequence: each of
    them, longest first, is matched with the longest other one that fits beside
    it. Shorter pieces, longest first, go where the least room is left that holds
    them. Sequences that look alike stay one range of numbers, which bounds the
    result by the number of lengths (some ten runs for each) whatever the counts.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    runs, bins = Runs(), 0
    gaps: list[tuple[int, int, int]] = []  # room left, first bin, bins; sorted

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        k = bisect_left(large, capacity - length + 1) - 1
        partner = large[k] if k >= 0 else None
        if partner == length and left[length] == 1:
            partner = large[k - 1] if k else None
        if partner is None:
            n, used = left[length], length
            runs.place(length, n, bins, 1, 0)
            left[length] = 0
        elif partner == length:
            n, used = left[length] // 2, 2 * length
            runs.place(length, 2 * n, bins, 2, 0)
            left[length] -= 2 * n
        else:
            n, used = min(left[length], left[partner]), length + partner
            runs.place(length, n, bins, 1, 0)
            runs.place(partner, n, bins, 1, length)
            left[length] -= n
            left[partner] -= n
        if used < capacity:
            insort(gaps, (capacity - used, bins, n))
        bins += n
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if left[x]), reverse=True):
        count = left[length]
        while count:
            k = bisect_left(gaps, (length, -1, -1))
            if k < len(gaps):
                room, first, n = gaps.pop(k)
            else:
                room, first, n = capacity, bins, -(-count // (capacity // length))
                bins += n
            each = room // length
            full = min(n, count // each)
            if full:
                runs.place(length, full * each, first, each, capacity - room)
                if room > each * length:
                    insort(gaps, (room - each * length, first, full))
                count, first, n = count - full * each, first + full, n - full
            if count and n:  # fewer than one sequence takes
                runs.place(length, count, first, count, capacity - room)
                insort(gaps, (room - count * length, first, 1))
                count, first, n = 0, first + 1, n - 1
            if n:
                insort(gaps, (room, first, n))
    return runs.rows


def ranked(pieces: DataFrame, order: list[str]) -> DataFrame:
    """``pieces`` with ``rank``, its number from 0 among the pieces of its length.

    A length that a third of the corpus shares is ranked in ``RANK_GROUPS``
    groups by different tasks; the groups' sizes then shift their ranks.
    """
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)).cast("int"))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grouped.groupBy("length", "rank_group").count().select(
        "length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    )
    within = Window.partitionBy("length", "rank_group").orderBy(*order)
    return (
        grouped.join(shifts, ["length", "rank_group"])
        .withColumn("rank", F.col("shift") + F.row_number().over(within) - 1)
        .drop("rank_group", "shift")
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset; see
    :func:`adpulse.llm.tokens.token_pieces` for the first five. Only documents
    longer than a sequence are cut. A null or empty text takes one token, repeated
    rows each have a place of their own, an empty table gives an empty result, and
    other columns of ``docs`` are not read.
    """
    pieces = stored(token_pieces(docs, capacity, vocabulary), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(pack_lengths(counts, capacity)) or [(0, 0, 0, 1, 0)], dtype=np.int64)
    keys = (runs[:, 0] << 44) + runs[:, 1]

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(np.int64), frame["rank"].to_numpy(np.int64)
            run = runs[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            frame["sequence_id"] = run[:, 2] + nth // run[:, 3]
            frame["offset"] = run[:, 4] + nth % run[:, 3] * length
            yield frame.drop(columns="rank")

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked(pieces, ["doc_id", "piece", "ids_crc32"]).select(*pieces.columns, "rank").mapInPandas(
        look_up, f"{fields}, sequence_id bigint, offset bigint"
    )
