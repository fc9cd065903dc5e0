"""A per-campaign daily totals table, merged by loaded days.

Each load computes the totals of the UTC days it covers from distinct
impressions and distinct clicks, and replaces exactly those days in the
table (dynamic partition overwrite). Reloading a day therefore replaces its
rows instead of adding to them, days may load in any order, and a load that
stops midway leaves the earlier partitions in place until a rerun replaces
them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.window import ReportWindow, in_window, utc_date
from adpulse.sources.tables import AdTables


def daily_totals(t: AdTables, days: Sequence[date] | None = None) -> DataFrame:
    """Totals per stored campaign id and UTC day for the given days (all days if None).

    Clicks meet the impressions of these days before replays of either are
    dropped, so other days' clicks are not compared with each other.
    """
    imps = t.impressions
    if days is not None:
        imps = in_window(imps, "impression_time", ReportWindow.of(min(days), max(days) + timedelta(days=1)))
    imps = imps.select("impression_id", "campaign_id", utc_date("impression_time").alias("day"), "impression_cost")
    if days is not None:
        imps = imps.where(F.col("day").isin(*days))
    per_impression = (
        imps.join(t.clicks.select("impression_id", "click_id", "cpc_amount"), "impression_id", "left")
        .dropDuplicates(["impression_id", "click_id"])
        .groupBy("impression_id", "campaign_id", "day", "impression_cost")
        .agg(F.count("click_id").alias("n"), F.sum("cpc_amount").alias("amount"))
    )
    return per_impression.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("n").alias("clicks"),
        F.coalesce(F.sum("impression_cost"), F.lit(0)).cast("decimal(22,4)").alias("impression_spend"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,4)").alias("click_spend"),
    )


def merge_days(t: AdTables, table_path: str, days: Sequence[date] | None = None) -> None:
    """Merge the totals of ``days`` into the table at ``table_path``, replacing those days.

    Without ``days`` all days of the data and of the table are replaced. A day that
    has become empty gets a row without impressions in place of its earlier rows;
    :func:`read_totals` leaves it out.
    """
    if days is not None and not days:
        return
    totals = daily_totals(t, days)
    spark = t.impressions.sparkSession
    if days is None:
        table = spark._jvm.org.apache.hadoop.fs.Path(table_path)
        known = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(table)
        replaced = [r["day"] for r in read_totals(spark, table_path).select("day").distinct().collect()] if known else []
    else:
        replaced = days
    if replaced:
        totals = totals.union(spark.createDataFrame([(None, day, 0, 0, Decimal(0), Decimal(0)) for day in replaced], totals.schema))
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).where("impressions > 0").select(
        "campaign_id", F.col("day").cast("date").alias("day"), "impressions", "clicks", "impression_spend", "click_spend"
    )
