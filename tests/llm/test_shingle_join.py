import random
import re

import numpy as np
import pytest

from adpulse.llm import shingle_join


def _plain(rows):
    """Compare all pairs of texts and join the groups."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = [doc_id for doc_id, _ in rows]
    links = [
        (a, b) for a in range(len(rows)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return sorted((doc_id, len(s), g) for (doc_id, _), s, g in zip(rows, sets, group))


def _texts():
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t\n", "one", "One", "one two three", "one two  THREE", "one two four", "a\u00a0b c d e", "\u00c9 b c d e f", "\u00e9 b c d e f"]
    for _ in range(25):
        text = draw.choices(words, k=draw.choice([5, 9, 30, 80, 400]))
        texts.append(" ".join(text))
        for _ in range(draw.randrange(6)):  # each copy changes the one before it, so chains arise
            text = list(text)
            for _ in range(max(1, len(text) // 80)):
                text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(" ".join(text[:len(text) - draw.choice([0, 0, 1, len(text) // 8])]))
    shared = " ".join(draw.choices(words, k=40))  # a passage that many otherwise different texts hold
    texts += [f"{' '.join(draw.choices(words, k=30))} {shared} {' '.join(draw.choices(words, k=n))}" for n in range(0, 60, 3)]
    texts += [shared] * 30
    draw.shuffle(texts)
    return texts


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rows = [(7 * k + 3, text) for k, text in enumerate(_texts())]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, key int").repartition(7)
    found = sorted(tuple(r) for r in shingle_join.shingle_components(docs).collect())
    assert found == _plain(rows)


def test_empty_table_null_ids_and_long_texts(spark):
    schema = "doc_id long, text string"
    assert shingle_join.shingle_components(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(4, long), (9, long + " end"), (None, long), (5, "x" * 3_000_000), (6, "X" * 3_000_000)]
    found = {r.doc_id: r.component_id for r in shingle_join.shingle_components(spark.createDataFrame(rows, schema)).collect()}
    assert found == {4: 4, 9: 4, None: 4, 5: 5, 6: 5} or found == {4: 4, 9: 4, None: None, 5: 5, 6: 5}


@pytest.mark.parametrize("seed", range(5))
def test_bitmaps_never_underrate_what_two_sets_share(seed):
    draw = random.Random(seed)
    text = [f"w{draw.randrange(500)}" for _ in range(draw.choice([20, 200, 2000]))]
    other = text[draw.randrange(len(text)):] + [f"v{draw.randrange(500)}" for _ in range(100)]
    a, b = (shingle_join.shingle_set(" ".join(t)) for t in (text, other))
    bound = shingle_join.overlap_bound(shingle_join.signature(a), shingle_join.signature(b), len(a), len(b))
    assert bound >= len(set(a.tolist()) & set(b.tolist()))
    differing = np.bitwise_count((shingle_join.parity_sketch(a) ^ shingle_join.parity_sketch(b)).view(np.uint64)).sum()
    assert differing <= len(set(a.tolist()) ^ set(b.tolist()))


def test_sizes_that_can_link_share_a_tile(spark):
    rows = spark.range(1, 2000).select("id").withColumn("tiles", shingle_join.size_tiles("id")).collect()
    tiles = {r.id: set(r.tiles) for r in rows}
    for n in range(1, 1500):
        for m in (n, n + 1, n * 100 // 75):
            if 100 * n >= 75 * m:
                assert tiles[n] & tiles[m]
