"""Finding benchmark items, also edited ones, in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import BARE, sequences, spaced, word_hashes

SEED_WORDS = 3
# Alignment scores: an equal word, another word, a missing or added one.
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.5
# A passage that scores as much as so many unchanged words counts, however long its item is.
PASSAGE_WORDS = 30
# Characters of test items compared in one pass over the documents.
BLOCK_CHARS = 4_000_000
TABLE_BITS = 22


def item_words(text: str | None) -> np.ndarray:
    """The word hashes of a text; case and marks do not count.

    In scripts without spaces each character is a word.
    """
    return word_hashes(spaced(text or "").encode("utf-8", "replace"), BARE)[0]


class Seeds:
    """Word sequences of test items, found in a document by table and search."""

    def __init__(self, grams: np.ndarray, items: np.ndarray, places: np.ndarray):
        order = np.argsort(grams, kind="stable")
        self.grams, self.items, self.places = grams[order], items[order], places[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[(grams & np.uint64(len(self.table) - 1)).astype(np.intp)] = True

    def positions(self, grams: np.ndarray) -> np.ndarray:
        """Where in ``grams`` a seed stands."""
        maybe = np.flatnonzero(self.table[(grams & np.uint64(len(self.table) - 1)).astype(np.intp)])
        at = np.searchsorted(self.grams, grams[maybe])
        return maybe[self.grams[np.minimum(at, len(self.grams) - 1)] == grams[maybe]] if len(self.grams) else maybe[:0]

    def hits(self, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, where it would begin in the document) for each seed in ``grams``."""
        found = self.positions(grams)
        first, last = (np.searchsorted(self.grams, grams[found], side) for side in ("left", "right"))
        for position, a, b in zip(found.tolist(), first.tolist(), last.tolist()):
            for k in range(a, b):
                yield int(self.items[k]), position - int(self.places[k])


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """The best local alignment (Smith-Waterman) of an item with a text, by words.

    Returns its score as a share of that of a full copy, and the word of the text
    at which it ends.
    """
    steps = -GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # words added in the text
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), end


def find_copies(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, item_id, score and end_word for each test item that a document copies.

    Around every three-word sequence that a document shares with an item, the two
    are aligned; the item counts as copied when the score reaches ``min_score`` of
    that of a full copy, which leaves room for changed, missing and added words.
    Of a long item, a passage that scores as much as PASSAGE_WORDS unchanged words
    is enough. A copy of which no three words in a row are left is not found.
    end_word is the word of the document where the best alignment ends.

    Items are compared in blocks of bounded size, one pass over the documents
    each. An item of one or two words is found where it stands whole. Null
    texts, and items without words, match nothing. Rows of
    ``docs`` that share a doc_id are reported once per item with their best score.
    """
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // BLOCK_CHARS))
    known = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        copies = _copies_of(texts, part["item_id"].tolist(), [item_words(t) for t in part["text"]], min_score, items.schema["item_id"].dataType.simpleString())
        found = copies if found is None else found.union(copies)
    best = F.max(F.struct("score", "end_word"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.score", "b.end_word")


def _copies_of(texts: DataFrame, ids: list, words: list[np.ndarray], min_score: float, item_kind: str) -> DataFrame:
    spark = texts.sparkSession
    grams = [sequences(w, SEED_WORDS) for w in words]
    lengths = sorted({min(len(w), SEED_WORDS) for w in words if len(w)})
    items = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])
    places = np.concatenate([np.empty(0, np.int32), *(np.arange(len(g), dtype=np.int32) for g in grams)])
    shared = spark.sparkContext.broadcast((Seeds(np.concatenate([np.empty(0, np.uint64), *grams]), items, places), words, ids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, words, ids = shared.value
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column(1)):
                own = item_words(text.as_py())
                tried, best = set(), {}
                for item, begin in chain.from_iterable(seeds.hits(sequences(own, n)) for n in lengths):
                    size = len(words[item])
                    area = begin // size  # seeds of one copy begin near each other
                    if (item, area) in tried:
                        continue
                    tried.add((item, area))
                    low = max(0, (area - 1) * size)
                    near = own[low:(area + 3) * size]
                    enough = min(min_score, PASSAGE_WORDS / size)
                    if np.isin(words[item], near).sum() < enough * size:
                        continue  # too few words in common for the score, in any order
                    score, end = alignment(words[item], near)
                    if score >= enough:
                        best[item] = max(best.get(item, (0.0, 0)), (score, low + end))
                rows += [(k, ids[item], *found) for item, found in best.items()]
            source, item, score, end = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(item, kind), pa.array(score, pa.float64()), pa.array(end, pa.int64())],
                ["doc_id", "item_id", "score", "end_word"],
            )

    kind = pa.string() if item_kind == "string" else pa.int64()
    doc_kind = texts.schema["doc_id"].dataType.simpleString()
    item_kind = "string" if item_kind == "string" else "bigint"
    return texts.mapInArrow(find, f"doc_id {doc_kind}, item_id {item_kind}, score double, end_word bigint")
