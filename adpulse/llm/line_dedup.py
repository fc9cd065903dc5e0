"""Removing lines that repeat, exactly or nearly, across a corpus.

Equal lines meet by one hash. The others have overlapping blocks of two words. As
each edit changes only the blocks around it, alike lines keep blocks of the same
SimHash. Lines that share one are compared, and those with few enough edits are alike.
Blocks are grouped one part after another, so only a part of them is on disk twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.components import IdFilter, connected_components, drop_unused_shuffles, joined_groups
from adpulse.llm.tables import passing_tables, stored, unused_name
from adpulse.llm.words import BARE, mix, spaced, word_hashes
from adpulse.session import materialize

# Two lines are alike if at most one in so many words of the longer one is edited.
WORDS_PER_EDIT = 5
# Words of a block.
BLOCK = 2
# Longer words count as words of so many bytes.
LONG_WORD = 15
# Lines of more words also have a bitmap of so many 64-bit numbers, as most bits of a small one would be set.
WIDE_FROM = 100
WIDE = 8
# Characters of the texts that are read at once.
READ_TOGETHER = 1 << 18
# The blocks are grouped in so many parts.
PARTS = 6
# All lines with a block in common are compared at once if they make no more pairs than this, and no more than
# MOST_NEAR for each line may be alike. Otherwise each meets only NEXT others before groups of lines are compared.
MOST_PAIRS = 1 << 26
MOST_NEAR = 32
NEXT = 5
# Rows and pairs that are compared at once.
TOGETHER = 1 << 19


def line_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text and the line number of each; marks and case do not count.

    In scripts without spaces each character is a word. The upper four bits of a
    hash are the length of the word, up to LONG_WORD bytes.
    """
    data = spaced(text).encode("utf-8", "replace")
    words, starts = word_hashes(data, BARE)
    raw = np.frombuffer(data, np.uint8)
    if len(words):
        length = np.add.reduceat(~BARE[0][raw], starts, dtype=np.int64)
        words = words >> np.uint64(4) | np.minimum(length, LONG_WORD).astype(np.uint64) << np.uint64(60)
    return words, np.searchsorted(np.flatnonzero(raw == 10), starts)


def block_keys(words: np.ndarray) -> np.ndarray:
    """A key for every two words in a row, lower for longer words.

    It is made of their SimHash, the bits that both have. Long words are rare in
    most languages, so low keys stand in few lines.
    """
    a, b = words[:-1], words[1:]
    length = (a >> np.uint64(60)) + (b >> np.uint64(60))
    return np.uint64(2 * LONG_WORD) - length << np.uint64(59) | mix(a & b) >> np.uint64(5)


def blocks_to_share(sizes: np.ndarray) -> np.ndarray:
    """The fewest blocks that a line of each size shares with any line alike.

    An edit changes at most BLOCK of the longer line's blocks.
    """
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    # The least is reached within WORDS_PER_EDIT sizes, as each further edit comes with as many words.
    for more in range(WORDS_PER_EDIT + 1):
        longer = sizes + more
        edits = longer // WORDS_PER_EDIT
        least = np.where(more <= edits, np.minimum(least, longer - BLOCK + 1 - BLOCK * edits), least)
    return least


def line_blocks(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the blocks by which each line is found, and how many each line has.

    All lines have their blocks in the same order, that of their keys. If two lines
    share k blocks, they also share one when each leaves out its last k - 1. So
    these, the most common ones, are not needed, and every two alike lines still
    have a key in common. Shorter lines than WORDS_PER_EDIT - 1 words are only like equal ones.
    """
    count = np.where(sizes >= WORDS_PER_EDIT - 1, sizes - BLOCK + 1, 0)
    if not count.any():
        return np.empty(0, np.uint64), np.zeros(len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), count)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    keys = block_keys(words)[first[owner] + rank]
    keys = keys[np.lexsort((keys, owner))]
    needed = rank <= (count - blocks_to_share(sizes))[owner]
    # A block that a line repeats counts each time, but is one key.
    needed[1:] &= (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[needed], np.bincount(owner[needed], minlength=len(sizes))


def word_bits(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of 128 bits, in two halves, with a bit set for each word of a line."""
    bit, upper = np.uint64(1) << (words >> np.uint64(30) & np.uint64(63)), (words >> np.uint64(40) & np.uint64(1)).astype(bool)
    return tuple(np.bitwise_or.reduceat(np.where(half, bit, np.uint64(0)), first).view(np.int64) for half in (upper, ~upper))


def wide_bits(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """A bitmap of WIDE numbers for each line of more than WIDE_FROM words, and an empty list for others."""
    wide = sizes > WIDE_FROM
    bits = np.zeros((wide.sum(), 64 * WIDE), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[wide]), (words[np.repeat(wide, sizes)] >> np.uint64(30)) % np.uint64(64 * WIDE)] = True
    offsets = np.append(0, np.cumsum(wide * WIDE)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.packbits(bits, axis=1).view(np.int64).ravel()))


def may_be_alike(a: Column, b: Column) -> Column:
    """A condition on the rows of two lines that all alike ones meet.

    A bit that only one line has stands for at least one word that the other lacks.
    """
    def missing(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseAND(F.bitwise_not(y)))

    def lacking(x: Column, y: Column) -> Column:
        return missing(x["upper"], y["upper"]) + missing(x["lower"], y["lower"])

    def lacking_wide(x: Column, y: Column) -> Column:
        return sum(missing(F.get(x["wide"], F.lit(k)), F.get(y["wide"], F.lit(k))) for k in range(WIDE))

    a, b = a["info"], b["info"]
    most = F.greatest(a["size"], b["size"])
    # The cheapest first: most lines that share a key differ in size or in the first bits.
    counts = [F.abs(a["size"] - b["size"]), lacking(a, b), lacking(b, a), *(F.coalesce(lacking_wide(*x), F.lit(0)) for x in ((a, b), (b, a)))]
    return reduce(and_, (WORDS_PER_EDIT * edits <= most for edits in counts))


def text_lines(text: str) -> tuple[np.ndarray, ...]:
    """Number, first word, words, hash and words' hashes of each line of a text that has words."""
    words, numbers = line_words(text)
    if not len(words):
        return (np.empty(0, np.int64),) * 3 + (words, words)
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    sizes = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, sizes)
    hashes = mix(np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), first))
    return numbers[first], first, sizes, hashes, words


def texts_together(texts: pa.Array, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """The texts at ``places``, joined as lines of one text of about READ_TOGETHER characters at a time.

    Each comes with the places of its texts and the line on which each starts.
    """
    own, begin, lines, length = [], [], 0, 0
    some = []
    for k in places.tolist():
        text = texts[k].as_py()
        own.append(k)
        begin.append(lines)
        some.append(text)
        lines, length = lines + text.count("\n") + 1, length + len(text)
        if length >= READ_TOGETHER:
            yield np.array(own), np.array(begin), "\n".join(some)
            own, begin, some, lines, length = [], [], [], 0, 0
    if own:
        yield np.array(own), np.array(begin), "\n".join(some)


def key_lists(keys: np.ndarray, owner: np.ndarray, n: int) -> pa.ListArray:
    """A list of keys for each of ``n`` lines; ``owner`` is the line of each key, in order."""
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))


def corpus_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line, node (a hash of its words), info and blocks of each line that has words.

    info has the number of words and their bitmap; blocks0, blocks1 and so on are the
    PARTS parts of the keys of :func:`line_blocks`, given once for equal lines of a partition.
    """
    names = [f"blocks{part}" for part in range(PARTS)]
    info = pa.struct([("size", pa.int64()), ("upper", pa.int64()), ("lower", pa.int64()), ("wide", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for own, begin, text in texts_together(batch.column(1), np.arange(batch.num_rows)):
                number, first, sizes, hashes, words = text_lines(text)
                if not len(number):
                    continue
                source = np.searchsorted(begin, number, "right") - 1
                nodes = hashes.view(np.int64)
                new = np.fromiter((not (node in seen or seen.add(node)) for node in nodes.tolist()), bool, len(nodes))
                keys, counts = line_blocks(words[np.repeat(new, sizes)], np.cumsum(sizes[new]) - sizes[new], sizes[new])
                owner, parts = np.repeat(np.flatnonzero(new), counts), keys % np.uint64(PARTS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(own[source])), pa.array(number - begin[source]), pa.array(nodes),
                        pa.StructArray.from_arrays([*map(pa.array, (sizes, *word_bits(words, first))), wide_bits(words, first, sizes)], fields=list(info)),
                        *(key_lists(keys[parts == part], owner[parts == part], len(nodes)) for part in range(PARTS)),
                    ],
                    ["doc_id", "line", "node", "info", *names],
                )

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(find, "doc_id bigint, line bigint, node bigint, info struct<size: bigint, upper: bigint, lower: bigint, wide: array<bigint>>, " + ", ".join(f"{name} array<bigint>" for name in names))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by their first one, about TOGETHER at a time, cut only where it changes."""
    held, n = [], 0

    def columns():
        return [np.concatenate(x) for x in zip(*held)]

    for batch in batches:
        rows = [x.to_numpy(zero_copy_only=False) for x in batch.columns]
        cut = int(np.searchsorted(rows[0], rows[0][-1])) if batch.num_rows else 0
        if cut and n + cut >= TOGETHER:
            held.append([x[:cut] for x in rows])
            yield columns()
            held, n, rows = [], 0, [x[cut:] for x in rows]
        held.append(rows)
        n += len(rows[0])
    if n:
        yield columns()


def near_lines(size: np.ndarray, upper: np.ndarray, lower: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the lines at ``a`` and ``b`` may be alike by their small bitmaps, as in :func:`may_be_alike`."""
    most = np.maximum(size[a], size[b])
    # Of signed numbers numpy counts the bits of the absolute value.
    x, y, v, w = (bits.view(np.uint64)[at] for bits in (upper, lower) for at in (a, b))
    only_a, only_b = (np.bitwise_count(i & ~j).astype(np.int64) + np.bitwise_count(k & ~l) for i, j, k, l in ((x, y, v, w), (y, x, w, v)))
    return WORDS_PER_EDIT * np.maximum(only_a, only_b) <= most


def compare_at_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines that share a key and may be alike, from rows (key, node, size, upper, lower) sorted by key.

    Such a pair is a row (null, a, b). If a key has too many pairs, each line is paired
    only with the next ones and the first one of its size, and the rows of the key are
    returned as (key, node, null), to be compared once groups are known.
    """
    for columns in whole_keys(batches):
        same = columns[0][1:] == columns[0][:-1]
        some = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(some):
            continue
        some = some[np.lexsort((columns[1][some], columns[2][some], columns[0][some]))]
        key, node, size, upper, lower = (x[some] for x in columns)
        # Equal lines of several partitions are one.
        new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
        key, node, size, upper, lower = (x[new] for x in (key, node, size, upper, lower))
        run = np.cumsum(np.append(False, key[1:] != key[:-1]))
        # The lines after each one that are not too long to be like it.
        order = run << 32 | size
        row = np.arange(len(key))
        others = np.searchsorted(order, run << 32 | WORDS_PER_EDIT * size // (WORDS_PER_EDIT - 1), "right") - row - 1
        later = np.bincount(run, others) > MOST_PAIRS
        others = np.where(later[run], np.minimum(others, NEXT), others)
        total = np.cumsum(others)
        cuts = np.searchsorted(total, np.arange(TOGETHER, total[-1] + TOGETHER, TOGETHER), "left") + 1
        pairs = [(row[:0], row[:0])]
        for low, high in zip([0, *cuts.tolist()], cuts.tolist()):
            a = np.repeat(row[low:high], others[low:high])
            b = a + 1 + np.arange(len(a)) - np.repeat((total - others)[low:high] - (total - others)[low:low + 1].sum(), others[low:high])
            near = near_lines(size, upper, lower, a, b)
            pairs.append((a[near], b[near]))
        a, b = map(np.concatenate, zip(*pairs))
        later |= np.bincount(run[a], minlength=len(later)) > MOST_NEAR * np.bincount(run)
        kept = ~later[run[a]] | (b - a <= NEXT)
        left = np.flatnonzero(later[run])
        first = np.searchsorted(order, order[left])
        near = (left - first > NEXT) & near_lines(size, upper, lower, first, left)
        a, b = np.concatenate([a[kept], first[near]]), np.concatenate([b[kept], left[near]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(key[left])]), pa.array(np.concatenate([node[a], node[left]])),
                pa.concat_arrays([pa.array(node[b]), pa.nulls(len(left), pa.int64())]),
            ],
            ["key", "a", "b"],
        )


def similar_lines(docs: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose lines differ in at most one in WORDS_PER_EDIT words.

    ``firsts`` names one document that holds each node; only those are read again.
    """
    pairs = stored(pairs.select("a", "b"), "line-pairs")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast((
        IdFilter(firsts.join(needed, "node", "left_semi").select("first.doc_id")), IdFilter(needed)
    ))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers, nodes = wanted.value
        for batch in batches:
            found = {}
            holders = np.flatnonzero(readers.may_hold(batch.column(0).to_numpy(zero_copy_only=False)))
            for _, _, text in texts_together(batch.column(1), holders):
                _, first, sizes, hashes, words = text_lines(text)
                # A word becomes one of all characters above the surrogates, so edits of words are those of a string.
                letters = (words % np.uint64(0x110000 - 0xE000) + np.uint64(0xE000)).astype("<u4")
                for i in np.flatnonzero(nodes.may_hold(hashes.view(np.int64))):
                    found[int(hashes.view(np.int64)[i])] = letters[first[i]:first[i] + sizes[i]].tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["node", "words"])

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = texts.mapInArrow(read, "node bigint, words string").groupBy("node").agg(F.any_value("words").alias("words"))
    lines = stored(lines.join(needed, "node", "left_semi"), "line-words")
    x, y = (lines.select(F.col("node").alias(c), F.col("words").alias(f"words_{c}")) for c in "ab")
    # -1 if there are more edits than allowed, which is known without counting them all.
    edits = F.expr(f"levenshtein(words_a, words_b, int(greatest(length(words_a), length(words_b)) div {WORDS_PER_EDIT}))")
    return pairs.join(x, "a").join(y, "b").where(edits >= 0).select("a", "b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line (from 0) of every line that repeats an earlier one.

    Lines are alike when their words are the same, or when changing, adding or
    removing at most one in WORDS_PER_EDIT words of the longer one makes them so. All
    such pairs are found. Of each connected group the first line, by doc_id and line,
    is not returned.
    """
    spark = docs.sparkSession
    with passing_tables(spark) as kept_tables:
        # The blocks take most of the space, and go before pairs of lines are looked at closely.
        with passing_tables(spark):
            blocks = stored(corpus_lines(docs), "line-blocks")
            lines = stored(blocks.select("doc_id", "line", "node"), "lines", kept_tables)
            kinds = stored(
                blocks.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max(F.struct("doc_id", "line")).alias("last"), F.any_value("info").alias("info")),
                "line-kinds", kept_tables,
            )
            met = []
            for part in range(PARTS):
                drop_unused_shuffles(spark)
                keys = blocks.select(F.explode(f"blocks{part}").alias("key"), "node", "info.size", "info.upper", "info.lower")
                compared = keys.repartition("key").sortWithinPartitions("key").mapInArrow(compare_at_keys, "key bigint, a bigint, b bigint")
                met.append(stored(compared, "compared-blocks", kept_tables))
        del keys, compared
        drop_unused_shuffles(spark)
        met = reduce(DataFrame.union, met)

        def verify(pairs: DataFrame) -> DataFrame:
            return similar_lines(docs, kinds, pairs)

        about = kinds.select("node", "info")
        x, y = (about.select(F.col("node").alias(c), F.struct("info").alias(f"line_{c}")) for c in "ab")
        pairs = met.where("key IS NULL").select("a", "b").distinct().join(x, "a").join(y, "b").where(may_be_alike(F.col("line_a"), F.col("line_b")))
        groups = connected_components(verify(pairs))
        later = met.where("key IS NOT NULL").select("key", F.col("a").alias("node")).join(about, "node").withColumn("place", F.lit(0))
        groups = joined_groups(groups, later, may_be_alike, verify)
        grouped = kinds.select("node", "first", "last").join(groups, "node", "left").where("component IS NOT NULL OR first < last")
        grouped = grouped.withColumn("component", F.coalesce("component", "node"))
        kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
        repeated = grouped.join(kept, "component").select("node", "kept")
        found = lines.select("doc_id", "line", "node").join(repeated, "node").where(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line")
        return materialize(found)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds.

    A document that loses every line that had a word is a copy and goes as a
    whole. Other columns stay, but for n_chars, if there is one, which is the new
    length. A null, empty or wordless text, and a row without a doc_id, stays as it
    is. Rows that share a doc_id are one document: they lose the same lines.
    """
    numbers, owner = unused_name(docs, "lines_to_drop"), unused_name(docs, "lines_of")
    dropped = repeated_lines(docs).groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("line").alias(numbers))
    joined = docs.join(dropped, F.col("doc_id") == F.col(owner), "left").drop(owner)
    at = joined.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            keep = np.ones(batch.num_rows, bool)
            for k, lines in enumerate(batch.column(batch.num_columns - 1)):
                if lines.is_valid and texts[k] is not None:
                    gone = set(lines.as_py())
                    texts[k] = "\n".join(x for i, x in enumerate(texts[k].split("\n")) if i not in gone)
                    keep[k] = any(map(str.isalnum, texts[k]))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(keep))

    out = joined.mapInArrow(cut, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
