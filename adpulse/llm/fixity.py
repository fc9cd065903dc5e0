"""Finding damaged records between replicas of web archives with hash trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored

PAGES_PER_ARCHIVE = 1_000
# Archives for the pages without an id.
UNNUMBERED_ARCHIVES = 4_096
# Bytes of an archive under one lowest node, and children of each node above.
RANGE_BYTES = 1 << 16
FANOUT_BITS = 4


def warc_records(pages: DataFrame, per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """``pages`` as response records of web archives: archive, offset and record (bytes).

    An archive holds the pages of ``per_archive`` ids in the order of page_id, url
    and html, one after another. A null URL or page body is written as empty; pages
    without an id are dealt by url and html over archives with numbers below 0.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8"))
    unnumbered = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(UNNUMBERED_ARCHIVES))
    before = Window.partitionBy("archive").orderBy("page_id", "url", "record").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pages.select("page_id", "url", record.alias("record"), F.coalesce(F.floor(F.col("page_id") / per_archive), unnumbered).alias("archive"))
        .withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)))
        .select("archive", "offset", "record")
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, offset, length and digest of each record; a null record counts as empty."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("archive", "offset", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))


def parents(nodes: DataFrame, node) -> DataFrame:
    """The nodes above ``nodes`` (archive, at, digest): a hash over the children in order."""
    children = F.array_sort(F.collect_list(F.struct("at", "digest")))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"], c["digest"])), ",")
    return nodes.groupBy("archive", node.alias("node")).agg(F.sha2(text, 256).alias("digest"))


def hash_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The levels of each archive's tree, lowest first: archive, node, digest.

    The lowest nodes cover RANGE_BYTES each, so neither the records under a node
    nor its children grow with the archive.
    """
    tree = [stored(parents(hashes.withColumnRenamed("offset", "at"), F.floor(F.col("at") / RANGE_BYTES)), "hash-tree")]
    while len(tree) < levels:
        below = tree[-1].withColumnRenamed("node", "at")
        tree.append(stored(parents(below, F.shiftright("at", FANOUT_BITS)), "hash-tree"))
    return tree


def differing(ours: DataFrame, theirs: DataFrame, key: list[str], more: list[str] = []) -> DataFrame:
    """The keys whose digest differs or that only one side has."""
    a = ours.select(*key, *more, F.col("digest").alias("digest_a"))
    b = theirs.select(*key, *[F.col(c).alias(f"{c}_b") for c in more], F.col("digest").alias("digest_b"))
    return a.join(b, key, "full").where(~F.col("digest_a").eqNullSafe(F.col("digest_b")))


def audit_replicas(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Where two replicas of the same archives differ: archive, offset, length, damage.

    Both have archive, offset and record. Each replica's records and ordered
    offset ranges are hashed into one tree per archive. The roots are compared
    first, then only the children of nodes that differ, down to the records, so
    sound archives cost one comparison each. damage is ``changed``, ``missing``
    (only ours has the record) or ``extra`` (only theirs does); length is ours, or
    theirs for an extra one. Equal or empty replicas give no rows. Repeated rows
    are compared as sets.
    """
    ours, theirs = (stored(record_hashes(r).distinct(), "record-hashes") for r in (ours, theirs))
    last = max(r.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for r in (ours, theirs)) // RANGE_BYTES
    levels = 1 + -(-last.bit_length() // FANOUT_BITS)
    trees = [hash_tree(r, levels) for r in (ours, theirs)]

    bad = differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in range(levels - 2, -1, -1):
        above = bad.withColumnRenamed("node", "above")
        a, b = (t[level].withColumn("above", F.shiftright("node", FANOUT_BITS)).join(above, ["archive", "above"], "left_semi") for t in trees)
        bad = differing(a, b, ["archive", "node"]).select("archive", "node")
    bad = stored(bad, "differing-ranges")
    a, b = (r.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(bad, ["archive", "node"], "left_semi") for r in (ours, theirs))
    damage = F.when(F.col("digest_b").isNull(), "missing").when(F.col("digest_a").isNull(), "extra").otherwise("changed")
    return differing(a, b, ["archive", "offset"], ["length"]).select(
        "archive", "offset", F.coalesce("length", "length_b").alias("length"), damage.alias("damage")
    )
