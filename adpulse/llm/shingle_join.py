"""Documents whose sets of word shingles are similar, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import IdFilter, drop_unused_shuffles, linked_components
from adpulse.llm.tables import stored
from adpulse.llm.words import mix, sequences, word_hashes

WORDS = 5
# Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
# Shingles are ordered by how often their bucket occurs in the corpus.
FREQUENCY_BUCKETS = 1 << 22
# Standard deviations by which a bucket must exceed the mean of its input partition to count.
ABOVE_CHANCE = 6
COUNTED_TOGETHER = 1 << 20
BITS_PER_SHINGLE = 4
# A sketch has so many 64-bit numbers; it tells apart sets of up to about 1,700 shingles.
SKETCH = 16
# Sets are compared within tiles, each for sizes with so many more binary digits than the tile before.
TILE_DIGITS = 2


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct WORDS-word shingles of a text."""
    return np.unique(sequences(word_hashes((text or "").encode("utf-8", "replace"))[0], WORDS))


def set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set, as a signed number."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def least_common(a: int | np.ndarray, b: int | np.ndarray):
    """The fewest common shingles with which sets of these sizes link."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def signature_bits(n: int) -> int:
    """The length of a set's bitmap, a power of two that grows with the set."""
    return max(64, 1 << (BITS_PER_SHINGLE * n - 1).bit_length())


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap with a bit set for each shingle."""
    bits = np.zeros(signature_bits(len(shingles)), bool)
    bits[(shingles >> np.uint64(20)).astype(np.int64) & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * SKETCH buckets, whether it has an odd number of the shingles.

    A shingle that only one of two sets has changes one bit, so their sketches
    differ in no more bits than there are such shingles.
    """
    counts = np.bincount((shingles >> np.uint64(30)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def overlap_bound(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """No fewer than the shingles that two sets share, from their bitmaps.

    A bit that only one bitmap has stands for at least one shingle that the other
    set lacks. A longer bitmap is folded to the length of the shorter one.
    """
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    size = min(len(x), len(y))
    x, y = np.bitwise_or.reduce(x.reshape(-1, size)), np.bitwise_or.reduce(y.reshape(-1, size))
    return min(n_a - int(np.bitwise_count(x & ~y).sum()), n_b - int(np.bitwise_count(y & ~x).sum()))


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """A level from 0 to 255 for each bucket, higher for one whose shingles more documents have.

    All documents are counted. The levels decide only which shingles are looked up
    first, never which documents link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held, n = np.zeros(FREQUENCY_BUCKETS, np.int32), [], 0

        def add():
            np.add(totals, np.bincount(np.concatenate(held), minlength=FREQUENCY_BUCKETS), out=totals, casting="unsafe")
            held.clear()

        for batch in batches:
            for text in batch.column(0):
                held.append((shingle_set(text.as_py()) & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64))
                n += len(held[-1])
                if n > COUNTED_TOGETHER:
                    add()
                    n = 0
        if held:
            add()
        mean = totals.mean()
        used = np.flatnonzero(totals > mean + ABOVE_CHANCE * np.sqrt(mean) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used], pa.int64())], ["bucket", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    out[rows["bucket"].to_numpy(np.intp)] = np.minimum(8 * np.log2(rows["n"].to_numpy(np.float64)), 255)
    return out


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set), signature, sketch and prefix of each document.

    The prefix has the rarest shingles, so many that two sets of which neither
    has one of the other's cannot link. The copies of a set within a partition
    share the first one's prefix, signature and sketch.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, nodes, signatures, sketches, prefixes = [], [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                n = len(shingles)
                node = set_id(shingles)
                sizes.append(n)
                nodes.append(node)
                if not n or node in seen:
                    signatures.append(None)
                    sketches.append(None)
                    prefixes.append(None)
                    continue
                seen.add(node)
                kept = n - -(-PERCENT * n // 100) + 1
                # Rarest bucket first; the hash decides among equals.
                order = np.lexsort((shingles, frequency.value[(shingles & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.intp)]))
                signatures.append(signature(shingles))
                sketches.append(parity_sketch(shingles))
                prefixes.append(shingles[order[:kept]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary()),
                    pa.array(sketches, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "node", "signature", "sketch", "prefix"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, node bigint, signature binary, sketch array<bigint>, prefix array<bigint>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(describe, schema)


def size_tiles(size: str):
    """The tiles of a set: its own, and the next if larger sets that link with it are there.

    Of two sets that can link, the smaller one is thus always in the larger one's tile.
    """
    def tile(n):
        return F.floor(F.length(F.bin(n)) / TILE_DIGITS).cast("int")

    return F.array_distinct(F.array(tile(F.col(size)), tile(F.floor(F.col(size) * 100 / PERCENT))))


def similar_sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets link.

    Bit counts of the bitmaps first drop the pairs that cannot share enough; the
    shingles themselves are then read only for the documents that are left.
    """
    signatures = sets.where("signature IS NOT NULL").groupBy("node").agg(F.any_value("signature").alias("signature"))

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([overlap_bound(*x) >= least_common(x[2], x[3]) for x in zip(a, b, n_a, n_b)], dtype=bool)

    left = stored(
        pairs.join(signatures.withColumnsRenamed({"node": "a", "signature": "bits_a"}), "a")
        .join(signatures.withColumnsRenamed({"node": "b", "signature": "bits_b"}), "b")
        .where(possible("bits_a", "bits_b", "info_a", "info_b")).select("a", "b"),
        "possible-pairs",
    )
    needed = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    readers = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(needed, "node", "left_semi")
    wanted = docs.sparkSession.sparkContext.broadcast(IdFilter(readers.select("doc_id")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.flatnonzero(wanted.value.may_hold(batch.column(0).to_numpy(zero_copy_only=False)))
            for at in range(0, len(keep), 500):
                found = [shingle_set(batch.column(1)[int(k)].as_py()) for k in keep[at:at + 500]]
                columns = [pa.array(map(set_id, found), pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep[at:at + 500])), *columns], ["doc_id", "node", "shingles"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shingles = stored(
        texts.mapInArrow(read, "doc_id bigint, node bigint, shingles array<bigint>")
        .join(readers, ["doc_id", "node"], "left_semi").select("node", "shingles"),
        "shingles",
    )
    x, y = (shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return left.join(x, "a").join(y, "b").where(100 * common >= PERCENT * union).select("a", "b")


def shingle_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Two documents link when their sets of distinct 5-word shingles have a Jaccard
    similarity of 0.75 or more. Words are what stands between ASCII white space,
    A-Z in lower case; a shorter text is one shingle. All links count, none is
    estimated: two linked sets share one of their rarest shingles and a tile of
    similar sizes, which gives the pairs to compare.

    One row per row of ``docs``. A null, empty or blank text has 0 shingles and is
    alone. Rows without a doc_id have no component and link nothing; rows that
    share a doc_id count as documents that link through it only if they are alike.
    """
    sets = stored(document_sets(docs), "shingle-sets")
    drop_unused_shuffles(docs.sparkSession)
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")

    def least_common_column(a: Column, b: Column) -> Column:
        return F.floor((PERCENT * (a["info"] + b["info"]) + 99 + PERCENT) / (100 + PERCENT))

    def may_link(a: Column, b: Column) -> Column:
        """Whether the sketches differ in no more bits than the shingles that only one of two linked sets has."""
        differing = sum(F.bit_count(F.get(a["sketch"], F.lit(k)).bitwiseXOR(F.get(b["sketch"], F.lit(k)))) for k in range(SKETCH))
        return differing <= a["info"] + b["info"] - 2 * least_common_column(a, b)

    def near(a: Column, b: Column) -> Column:
        """Whether enough shingles are left from the shared one on, in the order of both sets.

        That holds for the first shingle that two linked sets share. Sets that meet in
        two tiles are compared in the one that is the larger set's own.
        """
        needed = least_common_column(a, b)
        left = F.least(a["info"] - a["place"]["at"], b["info"] - b["place"]["at"])
        return (left >= needed) & (F.least(a["place"]["step"], b["place"]["step"]) == 0)

    prefixes = (
        known.where("prefix IS NOT NULL").select("node", "n_shingles", "prefix", F.posexplode(size_tiles("n_shingles")).alias("step", "tile"))
        .select(F.posexplode("prefix").alias("at", "shingle"), "step", "tile", "node", F.col("n_shingles").alias("info"))
        .select(F.xxhash64("shingle", "tile").alias("key"), "node", "info", F.struct("step", "at").alias("place"))
    )
    sketches = known.where("sketch IS NOT NULL").groupBy("node").agg(F.any_value("sketch").alias("sketch"))
    groups = linked_components(prefixes, near, lambda pairs: similar_sets(docs, known, pairs), sketches=sketches, may_link=may_link)

    # Copies first meet as one set, so a group of any size is two rounds of minima.
    least = known.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left")
    least = least.withColumn("component", F.coalesce("component", "node"))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(smallest, "component").select("node", "component_id")
    return (
        sets.select("doc_id", "n_shingles", "node").join(named, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
