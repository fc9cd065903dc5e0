"""Token ids of whole texts, cut into pieces of a bounded length."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits of the vocabulary's own pre-tokenizer, for printable ASCII in lower case.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PRINTABLE = re.compile(r"[!-~]+")
WORD = re.compile(r"[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
# Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SYMBOLS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in SHOWN)}
# Python takes these for white space, the vocabulary does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

END_ID = 1
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class WordIds(dict):
    """Ids of white-space-free chunks as little-endian 32-bit numbers, kept for reuse.

    The vocabulary drops white space and never joins text across it, so a text's
    ids are those of its chunks in a row. Words repeat, which makes looking them
    up some ten times faster than encoding each text. Beyond ``most`` chunks
    the memory is emptied and fills again; long chunks are never kept.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Names of special tokens stand for one id wherever they occur.
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self.most = most

    def __missing__(self, chunk: str) -> bytes:
        if self.special.search(chunk):
            packed = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        elif PRINTABLE.fullmatch(chunk):
            runs = ASCII_SPLIT.findall(chunk.lower())
            if len(runs) > 1:
                packed = b"".join(map(self.__getitem__, runs))
            else:
                packed = array("I", [t.id for t in self.model.tokenize(runs[0])]).tobytes()
        elif WORD.fullmatch(chunk) and "\u03a3" not in chunk and is_normalized("NFC", chunk):
            # The model reads each byte as a character of its own.
            symbols = chunk.lower().encode().decode("latin-1").translate(BYTE_SYMBOLS)
            packed = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        elif len(chunk) > 1 and chunk[-1] in ".,!?;:" and WORD.fullmatch(chunk, 0, len(chunk) - 1):
            packed = self[chunk[:-1]] + self[chunk[-1]]
        else:
            packed = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= 60:
            if len(self) >= self.most:
                self.clear()
            self[chunk] = packed
        return packed

    def of(self, text: str) -> bytes:
        """The ids of ``text``, 4 bytes each."""
        if any(c in text for c in SEPARATORS):
            return b"".join(map(self.__getitem__, filter(None, re.split("[ \t\n\r]", text))))
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One vocabulary per Python worker, shared by the tasks that it runs."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, capacity: int, vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing id 1, cut every ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (ids before it in its document),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and,
    with ``with_ids``, those bytes as ``ids``. A null or empty text has only the
    closing id. Every row of ``docs`` counts, repeated ones too; only its columns
    doc_id and text are read.
    """
    path = vocabulary or vocabulary_path()
    end = array("I", [END_ID]).tobytes()
    width = 4 * capacity
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # bounds what is held beside the batch
                part = batch.slice(at, 500)
                source, rows = [], []
                for k, text in enumerate(part.column(1)):
                    ids = known.of(text.as_py() or "") + end
                    for piece, first in enumerate(range(0, len(ids), width)):
                        own = ids[first:first + width]
                        source.append(k)
                        rows.append((piece, first // 4, len(own) // 4, zlib.crc32(own), own))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source)), pa.array(columns[0], pa.int32())]
                    + [pa.array(c, pa.int64()) for c in columns[1:4]]
                    + [pa.array(columns[4], pa.binary())] * with_ids,
                    ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids,
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)
