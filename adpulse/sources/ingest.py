"""Load raw exports of the serving database into clean tables.

Raw event tables hold replayed rows (exact copies) and, for impressions,
device types outside the declared domain. Ingest keeps one copy of each
row, normalizes device types, sets rows it cannot normalize aside, and
writes clean tables stored by UTC day. Dimension tables are checked for
NULL and repeated keys and are written only when their keys are sound.
Writes use ``mode("overwrite")``, so a rerun replaces earlier output.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.device import in_domain, normalized_device
from adpulse.functions.window import utc_date
from adpulse.sources.tables import conform, declared, schema_of, table_path


@dataclass
class IngestResult:
    clean: DataFrame
    counts: dict[str, int]
    quarantine: DataFrame | None = None


def _write_by_day(df: DataFrame, ts: str, day: str, path: str) -> DataFrame:
    (
        df.withColumn(day, utc_date(ts))
        .repartitionByRange(F.col(day), F.col(ts))
        .write.mode("overwrite")
        .partitionBy(day)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def _store_counts(spark: SparkSession, path: str, counts: dict[str, int]) -> dict[str, int]:
    spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts)).write.mode("overwrite").parquet(path)
    return counts


def ingest_impressions(raw: DataFrame, out_dir: str) -> IngestResult:
    """Clean impressions: one copy per row, device type normalized, odd devices quarantined.

    Writes ``<out_dir>/impressions`` (by ``impression_date``),
    ``<out_dir>/impressions_quarantine`` (rows with their raw device type) and
    ``<out_dir>/impressions_counts`` (rows read, dropped, quarantined and kept).
    """
    typed = conform(raw, "impressions")
    distinct = typed.dropDuplicates()
    normalized = distinct.withColumn("raw_device_type", F.col("device_type")).withColumn(
        "device_type", normalized_device("device_type")
    )
    quarantine_path = os.path.join(out_dir, "impressions_quarantine")
    normalized.filter(~in_domain("device_type")).drop("device_type").withColumnRenamed(
        "raw_device_type", "device_type"
    ).write.mode("overwrite").parquet(quarantine_path)
    clean = _write_by_day(
        normalized.filter(in_domain("device_type")).drop("raw_device_type"),
        "impression_time",
        "impression_date",
        os.path.join(out_dir, "impressions"),
    )
    quarantined = raw.sparkSession.read.parquet(quarantine_path)
    read, kept, quar = typed.count(), clean.count(), quarantined.count()
    counts = {"rows_read": read, "replays_dropped": read - kept - quar, "quarantined": quar, "kept": kept}
    _store_counts(raw.sparkSession, os.path.join(out_dir, "impressions_counts"), counts)
    return IngestResult(declared(clean, "impressions"), counts, quarantined)


def ingest_ad_clicks(raw: DataFrame, out_dir: str) -> IngestResult:
    """Clean clicks: one copy per row; everything else passes unchanged.

    Writes ``<out_dir>/ad_clicks`` stored by ``click_date`` and
    ``<out_dir>/ad_clicks_counts`` (rows read, dropped and kept).
    """
    typed = conform(raw, "ad_clicks")
    clean = _write_by_day(typed.dropDuplicates(), "click_time", "click_date", os.path.join(out_dir, "ad_clicks"))
    read, kept = typed.count(), clean.count()
    counts = {"rows_read": read, "replays_dropped": read - kept, "kept": kept}
    return IngestResult(declared(clean, "ad_clicks"), _store_counts(raw.sparkSession, os.path.join(out_dir, "ad_clicks_counts"), counts))


DIMENSIONS = ("advertisers", "campaigns", "locations", "users")


class KeyCheckError(ValueError):
    """A dimension table has NULL or repeated keys and was not written."""


def key_check(df: DataFrame, name: str) -> DataFrame:
    """Row count, NULL keys and repeated keys of a dimension table (one row)."""
    key = schema_of(name).fieldNames()[0]
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        F.countDistinct(key).alias("_distinct"),
    ).select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        (F.col("row_count") - F.col("_distinct") - F.col("null_keys")).cast("bigint").alias("duplicate_keys"),
    )


def ingest_dimensions(spark: SparkSession, location: str, out_dir: str, strict: bool = True) -> DataFrame:
    """Check and write the four dimension tables with their declared types.

    A table with a NULL or repeated key is not written; with ``strict`` the
    job then fails after the sound tables are written. Returns the checks.
    """
    checks, rejected = [], []
    for name in DIMENSIONS:
        df = conform(spark.read.parquet(table_path(spark, location, name)), name)
        row = key_check(df, name).first()
        checks.append(tuple(row))
        if row.null_keys or row.duplicate_keys:
            rejected.append(name)
            continue
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    result = spark.createDataFrame(checks, "table_name string, row_count bigint, null_keys bigint, duplicate_keys bigint")
    if strict and rejected:
        raise KeyCheckError(f"rejected tables with NULL or repeated keys: {', '.join(rejected)}")
    return result
