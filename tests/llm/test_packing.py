import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from adpulse.llm import packing
from adpulse.llm.tokens import vocabulary_path


def _ids(text):
    known = Tokenizer.from_file(vocabulary_path())
    return known.encode(text or "", add_special_tokens=False).ids + [1]


def _sound(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


def test_pieces_and_places_of_odd_texts(spark):
    texts = [None, "", "Hello WORLD, it's 12 o'clock", "café naïve 你好 \U0001f600", "<|endoftext|> a\x1cb", "x<|endoftext|>y <|ENDOFTEXT|>", "word " * 500, "word " * 500, "x" * 5000, "a\n\tb"]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = packing.pack_documents(docs, capacity=64).collect()
    _sound(rows, 64)
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for k, text in enumerate(texts):
        ids = _ids(text)
        for piece, at in enumerate(range(0, len(ids), 64)):
            own = ids[at:at + 64]
            expected[k, piece] = (at, len(own), zlib.crc32(array("I", own).tobytes()))
    assert found == expected and len(rows) == len(expected)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def _plain_best_fit(lengths, capacity):
    """The number of sequences when each piece, longest first, goes where it leaves least room."""
    room = []
    for length in sorted(lengths.elements(), reverse=True):
        fits = [(r, k) for k, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(capacity - length)
    return len(room)


@pytest.mark.parametrize("seed", range(8))
def test_packings_are_whole_and_tight(seed):
    draw = random.Random(seed)
    lengths = Counter(draw.choice([draw.randrange(1, 101), draw.randrange(1, 40), 51, 34]) for _ in range(1000))
    runs = sorted(packing.pack_lengths(lengths, 100))
    bins = defaultdict(list)
    for k, (length, rank, first, each, offset) in enumerate(runs):
        end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else lengths[length]
        for nth in range(end - rank):
            bins[first + nth // each].append((offset + nth % each * length, length))
    assert Counter(length for places in bins.values() for _, length in places) == lengths
    for places in bins.values():
        assert sum(length for _, length in places) <= 100
        assert all(a[0] + a[1] == b[0] for a, b in zip(sorted(places), sorted(places)[1:]))
    assert len(bins) <= _plain_best_fit(lengths, 100)
