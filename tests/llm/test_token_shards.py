import numpy as np

from adpulse.llm import token_shards
from adpulse.llm.tokens import vocabulary_path, word_ids


def test_permutation_is_one_to_one_and_keyed():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(token_shards.permute(np.arange(size), size, 5).tolist()) == list(range(size))
    a, b = (token_shards.permute(np.arange(1000), 1000, key) for key in (1, 2))
    assert (a != b).mean() > 0.9 and (a != np.arange(1000)).mean() > 0.9


def test_shards_hold_every_token_at_its_slot(spark, tmp_path):
    texts = [f"document {k} " * (k % 40) for k in range(300)] + [None, "", "long text " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    folder = str(tmp_path / "shards")
    index = token_shards.write_in_training_order(docs, folder, key=3, tokens=32, per_shard=50).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    records = token_shards.read_slots(folder, 0, len(index))
    assert (token_shards.read_slots(folder, 47, 60) == records[47:107]).all()
    found = {k: {} for k in range(len(texts))}
    for r in index:
        for s in r.spans:
            found[s.doc_id][s.start] = records[r.slot][s.offset:s.offset + s.length].tolist()
    known = word_ids(vocabulary_path())
    for k, text in enumerate(texts):
        ids = np.frombuffer(known.of(text or ""), np.uint32).tolist() + [1]
        assert [x for _, part in sorted(found[k].items()) for x in part] == ids
    # A smaller corpus in the same folder leaves no old sequence readable; repeated rows and rows without an id are written.
    few = spark.createDataFrame([(None, "a b"), (5, "c"), (5, "c")], "doc_id long, text string").coalesce(1)
    index = token_shards.write_in_training_order(few, folder, tokens=4, per_shard=50).collect()
    assert len(token_shards.read_slots(folder, 0, 10_000)) == len(index) == 2
    assert sorted((s.doc_id or 0, s.length) for r in index for s in r.spans) == [(0, 3), (5, 1), (5, 1), (5, 2)]
    assert token_shards.write_in_training_order(docs.limit(0), folder).count() == 0
    assert len(token_shards.read_slots(folder, 0, 10)) == 0
