"""Credentials in texts, told from copied examples by who owns them corpus-wide."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import stored

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A long unbroken value that names no kind; only its owners tell whether it is one.
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "opaque")


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of everything in ``text`` that may be a credential.

    Spans of one kind do not overlap; positions count code points. An opaque
    value has upper-case and lower-case letters and digits, and overlaps no
    other kind.
    """
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [(0, *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in HEX.finditer(text)]
    named = sorted(x[1:3] for x in found)
    for m in OPAQUE.finditer(text):
        value = m[0]
        if (
            not value.isalpha() and any(map(str.isdigit, value)) and value.lower() != value != value.upper()
            and not any(start < m.end() and m.start() < end for start, end in named)
        ):
            found.append((3, *m.span(), value))
    return sorted(found)


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 3) -> DataFrame:
    """Credentials of each document, with the ownership of their values in the corpus.

    Values are compared by hash. One that ``example_owners`` or more distinct
    owners hold is a copied example (a manual's sample key, say); a rarer one
    looks live. Named kinds (assign, access, hex) are reported either way;
    opaque values only when they look live, since a widely copied long word is
    no secret.

    Returns one row per row of ``docs``: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the named kinds' spans), spans (``kind:start:end``, comma-joined,
    by start), n_live, n_examples, and repositories, the largest number of them
    that hold one of its values. A null text counts as empty and rows without an
    owner as one more owner.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
        for batch in batches:
            found = [
                [
                    {"start": start, "kind": kind, "end": end, "value": hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).digest()}
                    for kind, start, end, value in candidates(text.as_py() or "")
                ]
                for text in batch.column(3)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(span))], names)

    names = ["doc_id", "owner", "repository", "found"]
    rows = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), F.col("text").cast("string"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(
        rows.mapInArrow(find, f"doc_id {kind}, owner string, repository string, found array<struct<start: bigint, kind: int, end: bigint, value: binary>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )

    # One row per value, owner and repository first: a value that everyone copies is counted by many tasks.
    each = scanned.select("row", "owner", "repository", F.explode("found").alias("s")).select("row", "owner", "repository", "s.*")
    held = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    ownership = (
        held.groupBy("value", "owner").agg(F.count("one").alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = each.join(ownership, "value").withColumn("live", F.col("owners") < example_owners)

    span = F.struct("start", "kind", "end", "live")
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("s"), F.max("repositories").alias("repositories"))

    def joined(spans):
        kinds = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")

    def number(test):
        return F.size(F.filter("s", test)).cast("long")

    spans = F.coalesce("s", F.array().cast("array<struct<start: bigint, kind: int, end: bigint, live: boolean>>"))
    base = F.filter("s", lambda s: s["kind"] < 3)
    return (
        scanned.select("row", "doc_id").join(per_row, "row", "left").withColumn("s", spans)
        .select(
            "doc_id",
            number(lambda s: s["kind"] == 0).alias("n_assign"),
            number(lambda s: s["kind"] == 1).alias("n_access"),
            number(lambda s: s["kind"] == 2).alias("n_hex"),
            F.sha2(joined(base), 256).alias("base_sha256"),
            joined(F.filter("s", lambda s: (s["kind"] < 3) | s["live"])).alias("spans"),
            number(lambda s: s["live"]).alias("n_live"),
            number(lambda s: ~s["live"]).alias("n_examples"),
            F.coalesce("repositories", F.lit(0)).alias("repositories"),
        )
    )
