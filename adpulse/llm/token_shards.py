"""Token sequences written to disk in the order in which training reads them."""

from __future__ import annotations

import json
import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored
from adpulse.llm.tokens import END_ID, vocabulary_path, word_ids
from adpulse.session import job_dir

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 4096
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. ``size`` - 1, computed for each number on its own.

    A Feistel network permutes the numbers of 2k bits, the least such power of
    four that holds ``size``; results beyond ``size`` are permuted again until
    they fall below it (fewer than four times on average).
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = np.asarray(index, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """The documents' ids one after another, each closed by id 1, cut into equal sequences.

    Each input partition is a stream of its own, whose last sequence may be
    shorter. Returns stream, nth (in its stream), n_tokens, ids (16-bit
    little-endian, compressed by zlib) and spans: for each document part in it doc_id, start (ids
    before it in its document), offset (in the sequence) and length. A null or
    empty text has only its closing id; repeated rows are written as often.
    """
    path = vocabulary or vocabulary_path()
    end = np.array([END_ID], np.uint16)
    span = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("offset", pa.int32()), ("length", pa.int32())])
    names = ["stream", "nth", "n_tokens", "ids", "spans"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.list_(span)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, stream = word_ids(path), TaskContext.get().partitionId()
        nth, filled, parts, spans, rows = 0, 0, [], [], []

        def close():
            nonlocal nth, filled, parts, spans
            rows.append((stream, nth, filled, zlib.compress(np.concatenate(parts).tobytes(), 1), spans))
            nth, filled, parts, spans = nth + 1, 0, [], []

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(known.of(text.as_py() or ""), np.uint32)
                if len(ids) and ids.max() > 65535:
                    raise ValueError("the vocabulary has ids above 16 bits")
                ids, at = np.concatenate([ids.astype(np.uint16), end]), 0
                while at < len(ids):
                    own = ids[at:at + tokens - filled]
                    parts.append(own)
                    spans.append({"doc_id": doc_id.as_py(), "start": at, "offset": filled, "length": len(own)})
                    at, filled = at + len(own), filled + len(own)
                    if filled == tokens:
                        close()
                if len(rows) >= 500:
                    yield batch_of(rows)
                    rows.clear()
        if parts:
            close()
        if rows:
            yield batch_of(rows)

    schema = (
        "stream int, nth bigint, n_tokens int, ids binary, "
        "spans array<struct<doc_id: bigint, start: bigint, offset: int, length: int>>"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


MANIFEST = "manifest.json"


def shard_name(shard: int) -> str:
    return f"tokens-{shard:08d}.bin"


def write_manifest(folder: str, **about: int) -> None:
    """Say what the folder holds, in place of an earlier manifest."""
    store, top = open_store(folder)
    store.create_dir(top, recursive=True)
    with store.open_output_stream(f"{top}/.{MANIFEST}") as out:
        out.write(json.dumps(about).encode())
    store.move(f"{top}/.{MANIFEST}", f"{top}/{MANIFEST}")


def write_in_training_order(
    docs: DataFrame,
    folder: str | None = None,
    key: int = 1,
    tokens: int = SEQUENCE_TOKENS,
    per_shard: int = SEQUENCES_PER_SHARD,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write the corpus as shards of fixed-stride token records, shuffled by ``key``.

    Every sequence gets a slot of one global permutation. Shard s holds the slots
    from s * ``per_shard`` on, each record ``2 * tokens`` bytes (16-bit
    little-endian ids, zeros after the last), so slot i is at byte
    ``i % per_shard * 2 * tokens`` and training resumes anywhere with one seek.
    A shard appears under its name only when whole, so a repeated task replaces
    it by the same bytes. ``folder`` is a path or URI that every executor reaches;
    by default a new one in the checkpoint folder. A manifest, written last, says how
    many sequences the shards hold; shards of an earlier, larger corpus don't count.

    Returns one row per sequence: slot, shard, byte_offset, n_tokens, ids_crc32,
    spans (see :func:`token_sequences`) and path. An empty table has no shards.
    """
    folder = qualified(docs.sparkSession, folder or job_dir(docs.sparkSession, "token-shards"))
    sequences = stored(token_sequences(docs, tokens, vocabulary), "token-sequences")
    sizes = sequences.groupBy("stream").count()  # one row per input partition
    before = Window.orderBy("stream").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("stream", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    shards = max(1, -(-total // per_shard))

    @F.pandas_udf("bigint")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        attempt, out, shard = TaskContext.get().taskAttemptId(), None, None

        def finish():
            out.close()
            store.move(f"{top}/.{attempt}-{shard_name(shard)}", f"{top}/{shard_name(shard)}")

        for batch in batches:
            crcs = []
            for own, ids in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist()):
                if own != shard:
                    if out:
                        finish()
                    store.create_dir(top, recursive=True)
                    out, shard = store.open_output_stream(f"{top}/.{attempt}-{shard_name(own)}"), own
                ids = zlib.decompress(ids)
                out.write(ids.ljust(2 * tokens, b"\0"))
                crcs.append(zlib.crc32(ids))
            paths = [posixpath.join(folder, shard_name(s)) for s in batch.column(1).to_pylist()]
            columns = [*batch.columns[:4], pa.array(crcs, pa.int64()), batch.column(5), pa.array(paths, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)
        if out:
            finish()

    names = ["slot", "shard", "byte_offset", "n_tokens", "ids_crc32", "spans", "path"]
    placed = (
        sequences.join(F.broadcast(starts), "stream")  # some bytes for each input partition
        .withColumn("slot", slot_of(F.col("first") + F.col("nth")))
        .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
        .select("slot", "shard", (F.col("slot") % per_shard * 2 * tokens).alias("byte_offset"), "n_tokens", "ids", "spans")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("slot")
    )
    schema = (
        "slot bigint, shard int, byte_offset bigint, n_tokens int, ids_crc32 bigint, "
        "spans array<struct<doc_id: bigint, start: bigint, offset: int, length: int>>, path string"
    )
    index = stored(placed.mapInArrow(write, schema), "token-shard-index")
    write_manifest(folder, sequences=total, tokens=tokens, per_shard=per_shard)
    return index


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI, so executors write to the store that Spark would."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return uri if "://" in uri else uri.replace(":", "://", 1)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, a path or a URI, and its path there."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)


def read_slots(folder: str, first: int, count: int) -> np.ndarray:
    """``count`` records from slot ``first`` on, one row of ids each, read in order; fewer at the end."""
    store, top = open_store(folder)
    with store.open_input_file(f"{top}/{MANIFEST}") as source:
        about = json.loads(source.read())
    tokens, per_shard = about["tokens"], about["per_shard"]
    count, out = min(count, about["sequences"] - first), []
    while count > 0:
        shard, at = divmod(first, per_shard)
        n = min(count, per_shard - at)
        with store.open_input_file(f"{top}/{shard_name(shard)}") as source:
            source.seek(at * 2 * tokens)
            out.append(np.frombuffer(source.read(n * 2 * tokens), "<u2").reshape(-1, tokens))
        first, count = first + n, count - n
    return np.concatenate(out) if out else np.empty((0, tokens), np.uint16)
