"""Load the six raw tables into a schema whose references all hold.

Parents load before their children, so a rejected advertiser takes its campaigns
with it, those their impressions, and those their clicks. Nothing is lost: every
rejected row stays beside the loaded tables as it was read, with all its reasons.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.device import in_domain, normalized_device
from adpulse.session import job_dir
from adpulse.sources.tables import AdTables, declared, schema_of

# The tables in loading order, with the parent that each reference names.
REFERENCES: dict[str, dict[str, str]] = {
    "advertisers": {},
    "locations": {},
    "campaigns": {"advertiser_id": "advertisers"},
    "users": {"location_id": "locations"},
    "impressions": {"campaign_id": "campaigns", "user_id": "users"},
    "ad_clicks": {"impression_id": "impressions"},
}
COUNTS = "table_name string, rows_read bigint, rows_repeated bigint, rows_rejected bigint, rows_loaded bigint"


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row for all that are equal once loaded, with ``copies`` and, for impressions, ``raw_device_type``.

    Rows that differ only in how they write a valid device type would be equal
    after loading, so they count as repeats already here.
    """
    if "device_type" not in df.columns:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    device = normalized_device("device_type")
    loaded = df.withColumns({"raw": F.struct("device_type"), "device_type": F.when(in_domain(device), device).otherwise(F.col("device_type"))})
    return loaded.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"), F.min("raw")["device_type"].alias("raw_device_type"))


def with_reasons(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reasons``, what keeps each from loading; an empty array if nothing does.

    ``parents`` has, by reference column, the loaded table that it names. A null
    reference passes.
    """
    reasons: list[Column] = []
    for column, parent in parents.items():
        found = f"{column}_found"
        keys = parent.select(F.col(column).alias(found)).where(F.col(found).isNotNull()).distinct()
        rows = rows.join(keys, F.col(column) == F.col(found), "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), f"{column} names no loaded row"))
    if "device_type" in rows.columns:
        reasons.append(F.when(~F.coalesce(in_domain("device_type"), F.lit(False)), "device_type outside its domain"))
    found = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    return rows.withColumn("reasons", found).drop(*(f"{column}_found" for column in parents))


def load_normalized_schema(t: AdTables, out_dir: str) -> DataFrame:
    """Write the tables that :data:`REFERENCES` lists to ``<out_dir>/<table>``, with their declared types.

    Equal rows load once. Rows that name no loaded row of a parent, and impressions
    whose device type is not mobile, desktop or tablet once trimmed and lower-cased
    (null is desktop), go to ``<out_dir>/rejected/<table>`` with table_name, reasons
    and ``copies``. A table without a device_type gets desktop throughout. Returns
    the counts of each table; a rerun replaces all output.
    """
    spark = t.advertisers.sparkSession
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name, references in REFERENCES.items():
        raw = declared(t.table(name), name)
        if name == "impressions" and "device_type" not in raw.columns:
            raw = raw.withColumn("device_type", F.lit(None).cast("string"))
        # Stored once, since both outputs and the counts read it.
        checked_dir = job_dir(spark, f"checked-{name}")
        with_reasons(distinct_rows(raw), {column: loaded[parent] for column, parent in references.items()}).write.parquet(checked_dir)
        checked = spark.read.parquet(checked_dir)
        fits = F.size("reasons") == 0

        columns = schema_of(name).fieldNames()
        path = os.path.join(out_dir, name)
        checked.where(fits).select(*columns).write.mode("overwrite").parquet(path)
        loaded[name] = spark.read.schema(schema_of(name)).parquet(path)
        as_read = [F.col("raw_device_type").alias(c) if c == "device_type" else F.col(c) for c in columns]
        checked.where(~fits).select(F.lit(name).alias("table_name"), "reasons", "copies", *as_read).write.mode("overwrite").parquet(
            os.path.join(out_dir, "rejected", name)
        )
        total = checked.agg(F.sum("copies"), F.count(F.lit(1)), F.count_if(~fits)).first()
        read, distinct, rejected = (n or 0 for n in total)
        counts.append((name, read, read - distinct, rejected, distinct - rejected))
    return spark.createDataFrame(counts, COUNTS)
