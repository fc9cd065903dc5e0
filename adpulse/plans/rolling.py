"""Reach and top users of any range of days, from stored daily summaries that merge.

Distinct users can't be added up over days, and the users with the most clicks of a
week need not lead on any of its days. Both are therefore answered from summaries
that can be combined: a sketch of the users of each campaign and day, and the users
with the most clicks of each day. Their size follows campaigns and days, not events.
Loading a day again replaces its summary alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.window import ReportWindow, in_window, utc_date
from adpulse.sources.tables import AdTables

# A sketch of 2^14 registers has a standard error of 0.8% and takes at most 16 KB.
REACH_REGISTERS_LOG2 = 14

# Users kept per day. A user left out of a day had at most 1/2000 of its clicks.
USERS_PER_DAY = 2000


def _of_days(events: DataFrame, time: str, days: Sequence[date] | None) -> DataFrame:
    """Events with their UTC ``day``, of the given days only."""
    if days is not None:
        events = in_window(events, time, ReportWindow.of(min(days), max(days) + timedelta(days=1)))
    events = events.withColumn("day", utc_date(time))
    return events if days is None else events.where(F.col("day").isin(*days))


def store_days(summary: DataFrame, path: str, days: Sequence[date] | None) -> DataFrame:
    """Replace ``days`` (None: all days of the summary and of the table) at ``path``; returns the table.

    A day that has become empty keeps one row that holds nothing but the day, so that
    its earlier rows go; readers leave it out.
    """
    spark = summary.sparkSession
    if days is None:
        table = spark._jvm.org.apache.hadoop.fs.Path(path)
        stored = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(table)
        days = [r.day for r in spark.read.parquet(path).select("day").distinct().collect()] if stored else []
    if days:
        summary = summary.unionByName(spark.createDataFrame([(d,) for d in days], "day date"), allowMissingColumns=True)
    summary.repartitionByRange("day", summary.columns[0]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(path)
    return spark.read.parquet(path)


def store_daily_reach(t: AdTables, path: str, days: Sequence[date] | None = None) -> DataFrame:
    """One sketch of the users of each campaign and day. ``days`` limits the events read and replaced."""
    users = _of_days(t.impressions, "impression_time", days).groupBy("campaign_id", "day").agg(
        F.hll_sketch_agg("user_id", REACH_REGISTERS_LOG2).alias("users")
    )
    return store_days(users, path, days)


def rolling_campaign_reach(daily: DataFrame, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct users of each campaign on the last days up to each day it served.

    A user seen on several of the days counts once; anonymous impressions count for nobody.
    """
    by_day = Window.partitionBy("campaign_id").orderBy(F.unix_date("day"))
    return daily.where("campaign_id IS NOT NULL").select(
        "campaign_id",
        "day",
        *(
            F.hll_sketch_estimate(F.hll_union_agg("users").over(by_day.rangeBetween(1 - n, 0))).cast("double").alias(f"reach_{n}d")
            for n in lengths
        ),
    )


def store_daily_top_users(
    t: AdTables, path: str, days: Sequence[date] | None = None, users_per_day: int = USERS_PER_DAY
) -> DataFrame:
    """The ``users_per_day`` known users with the most clicks of each click day.

    Clicks count once for each stored row of their impression, as in the report on users.
    """
    clicks = _of_days(t.clicks, "click_time", days).select("impression_id", "day")
    per_user = (
        clicks.join(t.impressions.select("impression_id", "user_id"), "impression_id")
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .join(t.users.select("user_id"), "user_id", "left_semi")
    )
    most = Window.partitionBy("day").orderBy(F.desc("clicks"), "user_id")
    top = per_user.withColumn("place", F.row_number().over(most)).where(F.col("place") <= users_per_day)
    return store_days(top.drop("place"), path, days)


def rolling_top_users(daily: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` users with the most clicks on the last ``days`` days up to each day with a click.

    An estimate is never above the true count, and below it by at most the clicks of
    these days divided by the users kept per day.
    """
    known = daily.where("user_id IS NOT NULL")
    counted = (
        known.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
        .join(known.select("day").distinct(), "day", "left_semi")
        .groupBy("day", "user_id")
        .agg(F.sum("clicks").alias("est_clicks"))
    )
    most = Window.partitionBy("day").orderBy(F.desc("est_clicks"), "user_id")
    return counted.withColumn("place", F.row_number().over(most)).where(F.col("place") <= k).select("day", "user_id", "est_clicks")
