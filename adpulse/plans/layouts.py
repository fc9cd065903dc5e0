"""Storage layouts for the ad tables, in place of database indexes.

A database index makes a time-range scan or a join cheap; on Spark the same
effect comes from how a table is written: day folders that a window filter
prunes, files range-split and sorted on a join key so row-group statistics
skip most of a file, and buckets that let joins and grouping on the key run
without a shuffle. Every layout keeps each input row exactly as often as it
appears, with its values unchanged, so every report gives the same rows on a
rewritten table. Writing with ``mode("overwrite")`` makes a rerun replace the
table instead of adding to it.

Sorting is done with range partitioning on the layout key followed by a sort
within each partition, never a single-task sort: a busy day, location or
campaign is split across several tasks and files.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.window import utc_date
from adpulse.sinks.files import publish_text
from adpulse.sources.tables import AdTables, declared, device_of_folder

DEFAULT_BUCKETS = 16
MAX_RECORDS_PER_FILE = 5_000_000


def write_layout(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, range-split and sorted on ``cluster_by``.

    ``partition_by`` columns become folders. The sort keys are prefixed with
    the folder columns, so each task writes few folders with sorted files.
    Returns the written table, read back.
    """
    keys = [*partition_by, *[c for c in cluster_by if c not in partition_by]]
    out = df
    if keys:
        cols = [F.col(c) for c in keys]
        out = out.repartitionByRange(partitions, *cols) if partitions else out.repartitionByRange(*cols)
        out = out.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in keys])
    writer = out.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def layout_impressions_time_campaign(impressions: DataFrame, path: str) -> DataFrame:
    """Impressions in one folder per UTC day, clustered by time then campaign."""
    df = declared(impressions, "impressions").withColumn("impression_date", utc_date("impression_time"))
    return write_layout(df, path, ("impression_date",), ("impression_time", "campaign_id"))


def layout_clicks_time_impression(clicks: DataFrame, path: str) -> DataFrame:
    """Clicks in one folder per UTC click day, grouped by impression id within a day."""
    df = declared(clicks, "ad_clicks").withColumn("click_date", utc_date("click_time"))
    return write_layout(df, path, ("click_date",), ("impression_id", "click_time"))


def layout_campaigns_advertiser(campaigns: DataFrame, path: str) -> DataFrame:
    """Campaigns range-split and sorted by advertiser id."""
    return write_layout(declared(campaigns, "campaigns"), path, (), ("advertiser_id", "campaign_id"))


def layout_users_location(users: DataFrame, path: str) -> DataFrame:
    """Users range-split and sorted by location id, then user id."""
    return write_layout(declared(users, "users"), path, (), ("location_id", "user_id"))


def layout_locations_name(locations: DataFrame, path: str) -> DataFrame:
    """Locations sorted by name (code point order, NULL first)."""
    return write_layout(declared(locations, "locations"), path, (), ("location_name", "location_id"))


def device_folder(col: str = "device_type"):
    """Folder value that keeps NULL and the empty string apart.

    Spark writes both NULL and '' partition values as its default partition,
    which would read back as NULL; prefixing stored text with '=' keeps every
    stored value distinct while the data files keep ``device_type`` itself.
    """
    c = F.col(col)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), c))


def layout_impressions_device_time(impressions: DataFrame, path: str) -> DataFrame:
    """Impressions in one folder per stored device type and UTC day."""
    df = (
        declared(impressions, "impressions")
        .withColumn("impression_date", utc_date("impression_time"))
        .withColumn("device_folder", device_folder())
    )
    written = write_layout(df, path, ("device_folder", "impression_date"), ("impression_time",))
    # The device is read from the folder name, so filters on it skip the other folders.
    return written.withColumn("device_type", device_of_folder()).select(*df.columns)


def device_window_scan(table: DataFrame, device: str | None, first_day, last_day) -> DataFrame:
    """Rows of the device/day layout for one stored device type and a day range.

    Filters on the folder columns, so only matching folders are read.
    """
    folder = F.lit("null") if device is None else F.lit("=" + device)
    return table.filter(
        (F.col("device_folder") == folder)
        & (F.col("impression_date") >= F.lit(first_day))
        & (F.col("impression_date") <= F.lit(last_day))
    )


# Bits of the rank of time and campaign, and of the device type, on the curve.
RANK_BITS, DEVICE_BITS = 7, 3


def _rank(value: Column, bounds: Sequence) -> Column:
    """How many of the ascending ``bounds`` are not above ``value``; 0 for NULL."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= value)) if bounds else F.lit(0)


def curve_position(impressions: DataFrame) -> Column:
    """Place of an impression on a Z-order curve over its time, campaign and device type.

    Times and campaigns are ranked between quantiles, so that each rank holds about as
    many rows, and device types between the most frequent ones. The curve takes one bit
    of each rank in turn, the highest first: any stretch of it covers a narrow range of
    all three. Only the bounds of the ranks, a few hundred values, reach the driver.
    """
    cuts = [i / 2**RANK_BITS for i in range(1, 2**RANK_BITS)]
    time = F.unix_micros("impression_time")
    times, campaigns = impressions.agg(F.percentile_approx(time, cuts), F.percentile_approx("campaign_id", cuts)).first()
    frequent = impressions.where("device_type IS NOT NULL").groupBy("device_type").count().orderBy(F.desc("count"), "device_type")
    devices = sorted(r.device_type for r in frequent.limit(2**DEVICE_BITS - 1).collect())
    ranks = (
        (_rank(time, times), RANK_BITS), (_rank(F.col("campaign_id"), campaigns), RANK_BITS), (_rank(F.col("device_type"), devices), DEVICE_BITS)
    )
    place = F.lit(0)
    for level in range(1, RANK_BITS + 1):
        for rank, bits in ranks:
            if level <= bits:
                place = place * 2 + F.shiftright(rank, bits - level).bitwiseAND(1)
    return place


def layout_impressions_any_filter(impressions: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """One copy of the impressions that serves filters on time, on campaign and on device type.

    Files follow a curve through all three (:func:`curve_position`), so each covers a
    narrow range of them, and a scan skips files and row groups by their statistics.
    Rows of a campaign or device that holds many are split further by the other two.
    The number of ``files`` follows the number of rows.
    """
    rows = declared(impressions, "impressions")
    n = files or max(bucket_count(rows.sparkSession), math.ceil(rows.count() / MAX_RECORDS_PER_FILE))
    placed = rows.withColumn("_place", curve_position(rows)).repartitionByRange(n, "_place", "impression_time")
    placed.sortWithinPartitions("_place", "impression_time").drop("_place").write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def bucket_count(spark: SparkSession) -> int:
    """Default bucket count: as many as shuffle partitions, and at least
    :data:`DEFAULT_BUCKETS`, so a bucketed read runs as many tasks as a shuffle."""
    return max(DEFAULT_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def layout_impressions_campaign_user(
    impressions: DataFrame, table: str, path: str, buckets: int | None = None
) -> DataFrame:
    """Impressions in ``buckets`` buckets by campaign id, sorted by campaign then user.

    The bucketing is recorded in the session catalog under ``table``, so a
    join or grouping on ``campaign_id`` against a table bucketed alike reads
    without a shuffle; pass the same ``buckets`` to both tables.

    Rows are first shuffled so that each writing task holds one piece of one
    bucket; without it every task would write a file for every bucket it
    meets. A bucket is cut into about one piece per
    :data:`MAX_RECORDS_PER_FILE` rows, so a campaign holding a large share of
    rows is written by many tasks, not one.
    """
    spark = impressions.sparkSession
    n = buckets or bucket_count(spark)
    rows = declared(impressions, "impressions").withColumn("_bucket", F.pmod(F.hash("campaign_id"), F.lit(n)))
    # One row per bucket, so broadcasting it is bounded by the bucket count.
    pieces = rows.groupBy("_bucket").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(MAX_RECORDS_PER_FILE)).cast("int").alias("_pieces")
    )
    spread = rows.join(F.broadcast(pieces), "_bucket").withColumn(
        "_piece", F.pmod(F.xxhash64("impression_id", "user_id", "impression_time"), F.col("_pieces"))
    )
    (
        spread.repartition("_bucket", "_piece")
        .drop("_bucket", "_piece", "_pieces")
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(n, "campaign_id")
        .sortBy("campaign_id", "user_id")
        .saveAsTable(table)
    )
    return spark.table(table)


# Time column and day folder of both event tables.
EVENT_TIMES = {"impressions": ("impression_time", "impression_date"), "ad_clicks": ("click_time", "click_date")}


def layout_events_by_impression(t: AdTables, path: str, buckets: int | None = None) -> AdTables:
    """Impressions and clicks in equally many buckets by impression id, in day folders; returns tables that read them.

    Every report on the returned tables joins clicks with impressions without moving
    either, and opens only the days of its window. The number of buckets follows the
    number of impressions, so that a task can hold one. It is stored with the tables, so
    :func:`read_event_layout` finds them in later sessions. A rerun replaces the tables;
    files of a run with another number of buckets stay unread.
    """
    spark = t.impressions.sparkSession
    n = buckets or max(bucket_count(spark), math.ceil(t.impressions.count() / MAX_RECORDS_PER_FILE))
    for name, (time, day) in EVENT_TIMES.items():
        (
            declared(t.table(name), name).withColumn(day, utc_date(time)).repartition(n, "impression_id")
            .write.mode("overwrite")
            .option("path", f"{path}/{n}_buckets/{name}")
            .partitionBy(day)
            .bucketBy(n, "impression_id")
            .sortBy("impression_id")
            .saveAsTable(_event_table(name, path))
        )
    publish_text(spark.createDataFrame([(str(n),)], "value string"), f"{path}/bucket_count")
    return read_event_layout(t, path)


def _event_table(name: str, path: str) -> str:
    return f"{name}_by_impression_{hashlib.md5(path.encode()).hexdigest()[:12]}"


def read_event_layout(t: AdTables, path: str) -> AdTables:
    """``t`` with both event tables read from the layout stored at ``path``, in any session.

    The session catalog learns the buckets and day folders again from what is stored.
    """
    spark = t.campaigns.sparkSession
    n = int(spark.read.text(f"{path}/bucket_count").first().value)
    stored = {}
    for name, (_, day) in EVENT_TIMES.items():
        table = _event_table(name, path)
        columns = [f"{c} {spark_type}" for c, spark_type in spark.read.parquet(f"{path}/{n}_buckets/{name}").dtypes if c != day]
        # Dropping a table that has a path of its own leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({', '.join(columns)}, {day} DATE) USING parquet PARTITIONED BY ({day}) "
            f"CLUSTERED BY (impression_id) SORTED BY (impression_id) INTO {n} BUCKETS LOCATION '{path}/{n}_buckets/{name}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {table}")
        stored[name] = spark.table(table)
    return t.with_(**stored)


def event_layout_summary(t: AdTables) -> DataFrame:
    """Rows and distinct impression ids of both event tables."""
    def summary(name: str) -> DataFrame:
        # Counting per id first keeps the count within the buckets.
        return t.table(name).groupBy("impression_id").agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count("impression_id").alias("impression_ids")
        ).select(F.lit(name).alias("table_name"), "row_count", "impression_ids")

    return summary("impressions").union(summary("ad_clicks"))


# Default layout of each table for the full rewrite.
TABLE_LAYOUTS = {
    "impressions": layout_impressions_time_campaign,
    "ad_clicks": layout_clicks_time_impression,
    "campaigns": layout_campaigns_advertiser,
    "users": layout_users_location,
    "locations": layout_locations_name,
    "advertisers": lambda df, path: write_layout(declared(df, "advertisers"), path, (), ("advertiser_id",)),
}


def build_table_layouts(t: AdTables, out_dir: str) -> tuple[DataFrame, str]:
    """Rewrite all six tables under ``out_dir`` in their default layouts.

    Each table lands in ``<out_dir>/<name>.parquet``, so :func:`load_tables`
    reads the result. Returns one row per table with the rows written, and
    the folder.
    """
    spark: SparkSession = t.impressions.sparkSession
    counts = []
    for name, df in t.by_name().items():
        written = TABLE_LAYOUTS[name](df, os.path.join(out_dir, f"{name}.parquet"))
        counts.append((name, written.count()))
    summary = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return summary, out_dir
