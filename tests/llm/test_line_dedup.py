import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adpulse.llm import line_dedup
from adpulse.llm.components import joined_groups


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(rows):
    """(doc_id, line) of every repeated line, by comparing all pairs of lines."""
    lines = []
    for doc_id, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            number, first, sizes, _, words = line_dedup.text_lines(line)
            if len(number):
                lines.append((doc_id, n, words.tolist()))
    lines.sort(key=lambda x: x[:2])
    group = list(range(len(lines)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, (_, _, a) in enumerate(lines):
        for j, (_, _, b) in enumerate(lines[:i]):
            if a == b or 5 * _edits(a, b) <= max(len(a), len(b)):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return sorted(line[:2] for k, line in enumerate(lines) if top(k) != k)


def test_repeated_lines_equal_those_of_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = [f"word{k}" for k in range(400)]
    pool = [draw.choices(words, k=n) for n in (6, 8, 20, 40, 60, 80) for _ in range(3)]
    rows = []
    for doc_id in range(60):
        text = []
        for _ in range(draw.randrange(1, 4)):
            line = list(draw.choice(pool)) if draw.random() < 0.6 else draw.choices(words, k=draw.choice([2, 7, 30]))
            if draw.random() < 0.5:
                line[draw.randrange(len(line))] = draw.choice(words)
            text.append(" ".join(line).capitalize() + draw.choice(["", ".", " !"]))
        rows.append((doc_id, "\n".join(text)))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows)
    assert len(_plain(rows)) > 20


def test_one_occurrence_stays_and_other_columns_too(spark):
    shared = "a line of seven words in total"
    rows = [
        (1, f"{shared}\nfirst", 5, "x"), (2, f"second\n{shared.upper()}!", 5, "y"), (3, shared, 5, "z"), (4, None, None, "n"), (5, "", 0, "e"),
        (6, "--\n..", 5, "m"), (None, shared, 5, "no id"), (7, "short line\nshort line", 5, "s"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, line string").withColumns({"node": F.lit(1), "lines_to_drop": F.lit(2)})
    found = {r.line: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert {k: r.text for k, r in found.items()} == {
        "x": rows[0][1], "y": "second", "n": None, "e": "", "m": "--\n..", "no id": shared, "s": "short line"
    }
    assert found["y"].n_chars == 6 and found["y"].node == 1
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def _recall(spark, share):
    """The part of edited lines found, among those that comparing all pairs finds."""
    draw = random.Random(6)
    words = [f"word{k}" for k in range(4000)]
    rows = []
    for k, size in enumerate([9, 10, 14, 15, 20, 30, 50, 100] * 50):
        line = draw.choices(words, k=size)
        other = list(line)
        for at in sorted(draw.sample(range(size), max(1, int(size * share))), reverse=True):
            other[at:at + 1] = draw.choice([["new"], [], ["new", other[at]]]) if size % 5 == 0 else ["new"]
        if 5 * _edits(line, other) <= max(len(line), len(other)):
            rows += [(k, " ".join(line)), (1000 + k, " ".join(other))]
    found = {r.doc_id for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(rows) > 500 and not any(doc_id < 1000 for doc_id in found)
    return len(found) / (len(rows) / 2)


def test_recall_of_edited_lines(spark):
    assert _recall(spark, 0.1) == 1
    assert _recall(spark, 0.2) == 1


def test_short_lines_and_scripts_without_spaces_repeat_too(spark):
    chinese, thai = "我们每天早上都在公园里散步", "เราเดินเล่นในสวนทุกเช้า"
    rows = [
        (1, "All rights reserved.\none"), (2, "two\nall rights reserved"), (3, f"{chinese}\n{thai}\nthree"), (4, f"four\n{chinese}"),
        (5, f"five\n{chinese.replace('早', '晚')}\n{thai}"), (6, "six\n他们昨天晚上去了城里的图书馆"),
    ]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(2, 1), (4, 1), (5, 1), (5, 2)]


def test_long_lines_are_compared_by_short_blocks_too(spark):
    line = random.Random(7).choices([f"word{k}" for k in range(4000)], k=600)
    other = list(line)
    other[4::5] = ["new"] * 120
    rows = [(1, " ".join(line)), (2, " ".join(other))]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(2, 0)]


def test_alike_lines_always_share_a_key():
    draw = random.Random(8)
    words = [f"word{k}" for k in range(30)]
    for _ in range(4000):
        line = draw.choices(words, k=draw.choice([4, 5, 6, 9, 10, 15, 29, 30, 100]))
        other = list(line)
        for _ in range((len(line) + 1) // 5):
            at = draw.randrange(len(other))
            other[at:at + 1] = draw.choice([["new"], [], ["new", other[at]]])
        _, first, sizes, _, hashes = line_dedup.text_lines(" ".join(line) + "\n" + " ".join(other))
        if 5 * _edits(line, other) <= max(sizes):
            keys, counts = line_dedup.line_blocks(hashes, first, sizes)
            assert line == other or set(keys[:counts[0]].tolist()) & set(keys[counts[0]:].tolist()), (line, other)


def test_lines_are_not_found_by_their_common_words():
    draw = random.Random(9)
    lines = []
    for k in range(300):
        line = draw.choices(["the", "of", "and", "to", "in"], k=20)
        for at in range(1, 18, 3):
            line[at] = f"longword{k}x{at}"
        lines.append(" ".join(line))
    _, first, sizes, _, hashes = line_dedup.text_lines("\n".join(lines))
    keys, counts = line_dedup.line_blocks(hashes, first, sizes)
    assert min(counts) > 0 and len(set(keys.tolist())) == len(keys)


def test_lines_that_share_a_key_are_all_compared_and_far_ones_make_no_rows(monkeypatch):
    draw = np.random.default_rng(3)
    key, node = np.sort(draw.integers(-200, 200, 3000)), draw.integers(0, 500, 3000)
    size, upper, lower = node * 7919 % 30 + 4, node * 104729 % 4096 - 2048, node * 1299709 % 256
    columns = [x.astype(np.int64) for x in (key, node, size, upper, lower)]
    batches = [pa.RecordBatch.from_arrays([pa.array(x[k:k + 97]) for x in columns], list("abcde")) for k in range(0, 3000, 97)]
    near = {}
    for k in set(key.tolist()):
        lines = {n: (s, (u % 2**64) << 64 | low) for n, s, u, low in zip(*(x[key == k].tolist() for x in columns[1:]))}
        near[k] = {
            (a, b) for a, (s, x) in lines.items() for b, (t, y) in lines.items()
            if a < b and 5 * max(abs(s - t), (x & ~y).bit_count(), (y & ~x).bit_count()) <= max(s, t)
        }
    for together, most in ((1 << 19, 1 << 26), (50, 1 << 26), (50, 20)):
        monkeypatch.setattr(line_dedup, "TOGETHER", together)
        monkeypatch.setattr(line_dedup, "MOST_PAIRS", most)
        rows = pa.Table.from_batches(line_dedup.compare_at_keys(iter(batches))).to_pylist()
        pairs = {tuple(sorted((r["a"], r["b"]))) for r in rows if r["key"] is None}
        later = {r["key"] for r in rows if r["key"] is not None}
        assert bool(later) == (most == 20)
        assert set().union(*(x for k, x in near.items() if k not in later)) <= pairs <= set().union(*near.values())


def test_groups_left_for_later_are_those_of_comparing_all_pairs(spark, monkeypatch):
    draw = random.Random(10)
    words = [f"word{k}" for k in range(60)]
    rows = []
    for k in range(150):
        line = [*words[:30], *draw.choices(words, k=6)]
        rows.append((k, " ".join(line[draw.randrange(8):])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lines = line_dedup.corpus_lines(docs).select("node", "info").distinct()
    keys = lines.crossJoin(spark.range(3).select(F.col("id").alias("key"))).withColumn("place", F.lit(0))
    kinds = line_dedup.corpus_lines(docs).groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    none = spark.createDataFrame([], "node long, component long")
    groups = joined_groups(none, keys, line_dedup.may_be_alike, lambda pairs: line_dedup.similar_lines(docs, kinds, pairs))
    first = {r.node: r.first.doc_id for r in kinds.collect()}
    found = {}
    for r in groups.collect():
        found.setdefault(r.component, []).append(first[r.node])
    assert sorted((k, 0) for group in found.values() for k in sorted(group)[1:]) == _plain(rows)
    assert len(_plain(rows)) > 5
