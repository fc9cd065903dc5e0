import heapq
from collections import defaultdict

import numpy as np
import pytest

from adpulse.llm import source_mix
from adpulse.llm.source_mix import mix_sources, shard_quotas, source_targets


def _levels(sizes, weights, share, repeats):
    """Targets by dividing what is over again and again until no source has too much."""
    names = sorted(sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    out, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeats * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: repeats * sizes[s] for s in full}
        left, free = left - sum(repeats * sizes[s] for s in full), free - full
    return out


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_quotas_equal_plain_versions(spark, seed):
    draw = np.random.Generator(np.random.PCG64(seed))
    sizes = {f"s{k:02}": int(x) for k, x in enumerate(draw.lognormal(7, 2, size=17))} | {"empty": 0}
    targets = source_targets(spark.createDataFrame(list(sizes.items()), "key string, source_size long"))
    found = {r["key"]: r["target"] for r in targets.collect()}
    assert found == pytest.approx(_levels(sizes, (5, 2, 1), 1.5, 2))

    given = {r["key"]: list(r["quotas"]) for r in shard_quotas(targets, shards=5, block_words=10).collect()}
    queue, won, words = [(-t, s) for s, t in sorted(found.items()) if t], defaultdict(int), sum(found.values())
    heapq.heapify(queue)
    ends = [round(words / 10 * (k + 1) / 5) for k in range(5)]
    for block in range(1, ends[-1] + 1):
        _, source = heapq.heappop(queue)
        won[source] += 1
        heapq.heappush(queue, (-found[source] / (2 * won[source] + 1), source))
        for shard in (k for k, end in enumerate(ends) if end == block):
            assert {s: q[shard] for s, q in given.items()} == {s: won[s] for s in given}


def test_documents_give_what_their_source_owes(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 7)
    draw = np.random.Generator(np.random.PCG64(9))
    rows = [(k, " ".join(["w"] * int(n)), f"s{k % 4}", 1) for k, n in enumerate(draw.integers(0, 300, size=120))]
    rows += [(500, None, "s1", 1), (501, " \t\n", "s1", 1), (502, "a b c", None, 1), (None, "x y " * 50, None, 1), (7, rows[7][1], "s3", 1), (503, "long " * 20_000, "s2", 1), (504, "", "only empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs, block_words=16, shards=3).collect()
    assert len(found) == len(rows)
    by = defaultdict(list)
    for r in found:
        by[r["source"]].append(r)
        assert r["taken"] == sum(p["words"] for p in r["parts"]) <= 2 * r["size"]
        assert all(0 <= p["start"] and p["start"] + p["words"] <= r["size"] and 0 <= p["shard"] < 3 for p in r["parts"])
    for own in by.values():
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 32
    assert {r["doc_id"]: r["size"] for r in found if r["doc_id"] in (500, 501, 502)} == {500: 0, 501: 0, 502: 2}
    again = mix_sources(docs.repartition(5), block_words=16, shards=3).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
    assert [r["taken"] for r in mix_sources(spark.createDataFrame([(1, "", "a")], "doc_id long, text string, source string")).collect()] == [0]
