"""Connected groups of a graph whose links are found by shared keys."""

from __future__ import annotations

import gc
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import passing_tables, stored
from adpulse.session import materialize

DRAWS = 2


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It does so only once the garbage collector has run where the plans are held,
    by default every half hour; rounds of small jobs would fill the disks before.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (a, b).

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node among them, until nothing changes: about as many rounds as
    the logarithm of the longest path. Neighbours are never gathered in one
    place, so a node may have any number of them.
    """
    spark = links.sparkSession
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30)))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")
            ).distinct()
        before = state
        drop_unused_shuffles(spark)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = materialize(
            small.select("a", F.col("least").alias("b")).union(small.where("b > least").select("b", "least")).distinct()
        )


def linked_components(
    members: DataFrame, near: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame],
    sketches: DataFrame | None = None, may_link: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Connected groups of nodes, where links are only possible between nodes that share a key.

    ``members`` has key, node, info and place (what is particular to the key).
    ``near(a, b)`` is a cheap condition on two rows of a key that holds for at least
    one of the keys that linked nodes share; ``verify`` returns the true links among
    pairs (a, b, info_a, info_b).

    Groups of thousands of copies would make millions of pairs. So first each
    node is compared only with the first node of the keys it shares most, which
    joins such groups by one link per member. First is the one with the lowest place:
    an original that its edited copies link with, but they not with each other, has
    nothing of its own before what it shares. :func:`joined_groups` finds the other links.
    """
    with passing_tables(members.sparkSession):
        key = Window.partitionBy("key")
        shared = stored(
            members.withColumns({"first": F.min(F.struct("place", "node", "info")).over(key), "low": F.min("node").over(key), "high": F.max("node").over(key)})
            .where("low < high").drop("low", "high"),
            "shared-keys",
        )
        drop_unused_shuffles(members.sparkSession)
        first = (
            shared.where((F.col("node") != F.col("first.node")) & near(F.struct("info", "place"), F.col("first")))
            .withColumn("first", _without_place("first")).groupBy("node", "info", "first").agg(F.count(F.lit(1)).alias("common"))
            .groupBy("node", "info").agg(F.max_by("first", F.struct("common", "first")).alias("other"))
        )
        groups = connected_components(verify(first.select(
            F.col("node").alias("a"), F.col("other.node").alias("b"), F.col("info").alias("info_a"), F.col("other.info").alias("info_b")
        )))
        return joined_groups(groups, shared.drop("first"), near, verify, sketches, may_link)


def _without_place(x: str) -> Column:
    return F.struct(F.col(f"{x}.node").alias("node"), F.col(f"{x}.info").alias("info"))


def joined_groups(
    groups: DataFrame, shared: DataFrame, near: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame],
    sketches: DataFrame | None = None, may_link: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """``groups`` (node, component), joined by all links between nodes that share a key of ``shared``.

    The arguments are those of :func:`linked_components`. DRAWS times, each node is
    compared with one drawn node of another group for every key that groups still
    share. Last, all pairs that are in different groups even so are compared, so no
    link between groups is missed. The result is that of comparing all pairs.

    ``sketches`` (node, sketch) may tell more of each node than each of its keys should
    carry. Those last pairs then must also meet ``may_link(a, b)``, a condition on info
    and sketch that all linked nodes meet.
    """
    key = Window.partitionBy("key")

    def joined(links: DataFrame) -> DataFrame:
        """The groups once ``links`` join some of them; each old group enters as links to its smallest node."""
        return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    def between_groups(keys: DataFrame, turn: int) -> DataFrame:
        """The keys that different groups share, each with one of its rows, the lowest or one drawn at random, as ``main``."""
        order = [F.col("place").alias("before")] if turn == 0 else []
        draw = F.struct(*order, F.xxhash64("node", "key", F.lit(turn)).alias("draw"), "node", "info", "place", "component")
        grouped = keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        return stored(
            grouped.withColumns({"low": F.min("component").over(key), "high": F.max("component").over(key), "main": F.min(draw).over(key)})
            .where("low < high").select("key", "node", "info", "place", "component", "main"),
            "keys-between-groups",
        )

    apart = between_groups(shared, 0)
    for turn in range(DRAWS):
        drawn = apart.where((F.col("component") != F.col("main.component")) & near(F.struct("info", "place"), F.col("main"))).select(
            F.col("node").alias("a"), F.col("main.node").alias("b"), F.col("info").alias("info_a"), F.col("main.info").alias("info_b")
        )
        groups = joined(verify(drawn.distinct()))
        apart = between_groups(apart.select("key", "node", "info", "place"), turn + 1)

    # Two nodes that share a key mostly share the one before it too, and were compared there if they were near.
    before = Window.partitionBy("node").orderBy("place", "key")
    apart = apart.withColumn("before", F.lag(F.struct("key", "info", "place")).over(before)).where("before IS NULL OR before.key <> key")
    fields = ["node", "info", "place", "before"]
    if sketches is not None:
        apart = apart.join(sketches, "node")
        fields.append("sketch")
    # Most rows of a common key are in its main row's group; only the others are joined with all rows.
    node = F.struct(*fields)
    one = apart.where("component <> main.component").select("key", node.alias("x"), F.col("component").alias("component_x"))
    other = apart.select("key", node.alias("y"), F.col("component").alias("component_y"), F.col("main.component").alias("main"))
    x, y = F.col("x"), F.col("y")
    compared = F.coalesce((x["before"]["key"] == y["before"]["key"]) & near(x["before"], y["before"]), F.lit(False))
    rest = (
        one.join(other, "key")
        .where("component_x <> component_y AND (component_y = main OR component_x < component_y)")
        .where(near(x, y) & ~compared & (may_link(x, y) if may_link else F.lit(True))).select(_without_place("x").alias("x"), _without_place("y").alias("y"))
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.info").alias("info_a"), F.col("y.info").alias("info_b"))
    )
    return joined(verify(rest))


class IdFilter:
    """Tells which ids may be in ``ids``: all that are, and few others.

    A table of 2**24 bits, so its size does not depend on the number of ids. It
    keeps rows that a later join would drop from being computed and shuffled.
    """

    BITS = 24

    def __init__(self, ids: DataFrame):
        (name,) = ids.columns
        bit = F.pmod(F.col(name), F.lit((1 << self.BITS) - 3))
        flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))
        words = ids.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(flag).alias("bits"))
        self.words = np.zeros(1 << (self.BITS - 5), np.int64)
        rows = words.toPandas()  # at most 2**19 rows
        self.words[rows["word"].to_numpy(np.intp)] = rows["bits"]

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        bit = ids.astype(np.int64) % ((1 << self.BITS) - 3)
        return (self.words[bit >> 5] >> (bit & 31)) & 1 == 1
