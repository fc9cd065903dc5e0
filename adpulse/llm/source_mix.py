"""Mixing the sources of a corpus to target weights.

The texts of a source are laid end to end in a seeded order and cut into blocks of
equally many words. Sainte-Laguë apportionment gives whole blocks to the sources,
always to the one with the highest quotient, and the quotas of a shard are the
blocks that its sources win while it fills. A source then spreads its quota evenly
over its blocks. Every document's share follows from its place in the source, so
blocks are never listed, sorted or shuffled. All of it is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
# Documents of a source that are laid end to end by one task.
BUCKET_ROWS = 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``sizes`` (key, source_size) with ``target``, the words that each source should give.

    The sources, in the order of their keys, take the weights in turn and divide
    ``share`` times all words. None gives more than ``repeats`` times its size; what
    it leaves is divided among the others by weight. The level at which every
    source has its weight's worth or its limit is the highest of those found by
    taking the sources that run out first as full, one more each time.
    """
    everywhere = Window.orderBy("key")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(everywhere) - 1) % len(weights) + 1).cast("int")).cast("double"))
    limited = weighted.withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
    runs_out = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    full = F.coalesce(F.sum("limit").over(runs_out.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(runs_out.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(Window.partitionBy())
    levels = limited.withColumn("level", (words * share - full) / others)
    return levels.withColumn("target", F.least("limit", F.max("level").over(Window.partitionBy()) * F.col("weight"))).select("key", "source_size", "target")


def shard_quotas(targets: DataFrame, shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """key and ``quotas``, the blocks that each source has given by the end of each shard.

    Blocks are apportioned by Sainte-Laguë: the n-th block of a source has the
    quotient target / (2n - 1), and the highest quotients win. By the time the
    quotients have fallen to a given value, the blocks won can be told up to half a
    block for each source, so only a few blocks of each need to be ranked.
    """
    every = Window.partitionBy("shard")
    filled = (
        targets.where("target > 0").withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumns({"sources": F.count(F.lit(1)).over(every), "words": F.sum("target").over(every)})
        .withColumn("blocks", F.round(F.col("words") / block_words * F.col("shard") / shards).cast("long"))
    )

    def won(blocks):
        return F.greatest(F.floor(F.col("target") * blocks / F.col("words") + 0.5), F.lit(0))

    near = filled.withColumns({"sure": won(F.col("blocks") - F.col("sources")), "most": won(F.col("blocks") + F.col("sources"))})
    near = near.withColumn("open", F.col("blocks") - F.sum("sure").over(every))
    contested = near.where("most > sure").withColumn("n", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
    quotient = F.row_number().over(every.orderBy(F.desc(F.col("target") / (2 * F.col("n") - 1)), "key"))
    gained = contested.withColumn("place", quotient).where("place <= open").groupBy("key", "shard").agg(F.count(F.lit(1)).alias("gained"))
    return (
        near.join(gained, ["key", "shard"], "left").withColumn("quota", F.col("sure") + F.coalesce("gained", F.lit(0)))
        .groupBy("key").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "quota"))), lambda x: x["quota"]).alias("quotas"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2, shards: int = 16, block_words: int = BLOCK_WORDS, seed: int = 1
) -> DataFrame:
    """What each document gives to a mix with ``share`` times the words of the corpus.

    Returns one row per row of ``docs`` (doc_id, text, source): doc_id, source, size
    (its words), source_size, target (both its source's), taken (the words that the
    mix takes, repeats counted) and ``parts``, an array of (shard, start, words) that
    says which words go to which shard. A source comes within about a block of its
    target, and no word is taken more than ``repeats`` times. The same rows and seed
    give the same mix.

    Null, empty and blank texts have no words and give none. Documents without a
    source are one source, last in order. Rows that repeat each count. One task
    orders the list of sources, of which there should be less than some millions.
    """
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    sized = stored(
        docs.select("doc_id", "source", key.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")),
        "document-sizes",
    )
    dealt = sized.withColumn("bucket", F.pmod("draw", F.lit(sized.count() // BUCKET_ROWS + 1)))
    buckets = stored(dealt.groupBy("key", "bucket").agg(F.sum("size").alias("words")), "bucket-sizes")
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("key", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))

    targets = stored(source_targets(buckets.groupBy("key").agg(F.sum("words").alias("source_size")), weights, share, repeats), "source-targets")
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.join(shard_quotas(targets, shards, block_words), "key", "left").withColumn("blocks", blocks)
    plan = stored(plan.withColumn("quotas", F.transform("quotas", lambda q: F.least(q, F.col("blocks") * repeats))), "source-quotas")

    within = Window.partitionBy("key", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        dealt.join(starts, ["key", "bucket"]).withColumn("end", F.col("start") + F.sum("size").over(within))
        .withColumn("first", F.col("end") - F.col("size")).join(plan, "key")
    )

    def draws(block):
        """How many of its blocks a source has given when ``block`` comes up."""
        return F.floor(block.cast("decimal(19,0)") * F.element_at("quotas", -1).cast("decimal(19,0)") / F.col("blocks")).cast("long")

    def parts_of(block):
        start = F.greatest(F.col("first"), block * block_words)
        words = F.least(F.col("end"), (block + 1) * block_words) - start
        # An empty array if the block is not drawn, else an entry for each time that it is.
        given = F.filter(F.sequence(draws(block), draws(block + 1)), lambda n: n < draws(block + 1))
        return F.transform(given, lambda n: F.struct(
            F.size(F.filter("quotas", lambda q: q <= n)).alias("shard"), (start - F.col("first")).alias("start"), words.alias("words")
        ))

    covered = F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))
    parts = F.when((F.col("size") > 0) & F.col("quotas").isNotNull(), F.flatten(F.transform(covered, parts_of)))
    found = placed.withColumn("parts", F.coalesce(parts, F.array().cast("array<struct<shard: int, start: bigint, words: bigint>>")))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "parts")
