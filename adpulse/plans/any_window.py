"""Campaign totals of any window of whole days, from one stored summary.

The reports count an impression once for each of its clicks in the window, or once
without any. Whether it has any depends on the window, so plain daily counts can't
be added up. The summary therefore keeps, for each day on which impressions were
clicked, the last day before on which they were: a window counts such a day as an
impression's first click exactly if that earlier day lies before the window. Its
size follows campaigns and days, not events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.window import utc_date
from adpulse.sources.tables import AdTables

MONEY = "decimal(22,4)"


def _money(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def pair_summary(t: AdTables) -> DataFrame:
    """Counts and costs per campaign, impression day, click day and the click day before it.

    Rows without a click day have all impressions of the day. Rows with one have
    ``clicks``, the impressions clicked (``impressions``) and, once for each click,
    their cost (``click_cost``).
    """
    imps = t.impressions.select("impression_id", "campaign_id", utc_date("impression_time").alias("impression_day"), "impression_cost")
    clicked = t.clicks.groupBy("impression_id", utc_date("click_time").alias("click_day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("cpc_amount").alias("amount")
    )
    before = F.lag("click_day").over(Window.partitionBy("impression_id").orderBy("click_day"))
    pairs = imps.join(clicked.where("click_day IS NOT NULL").withColumn("day_before", before), "impression_id")
    keys = ["campaign_id", "impression_day", "click_day", "day_before"]
    by_click = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("impressions"), _money("impression_cost").alias("cost"), F.sum("clicks").alias("clicks"),
        _money(F.col("impression_cost") * F.col("clicks")).alias("click_cost"), _money("amount").alias("click_amount"),
    )
    nothing = F.lit(0).cast(MONEY)
    alone = imps.groupBy("campaign_id", "impression_day").agg(F.count(F.lit(1)).alias("impressions"), _money("impression_cost").alias("cost"))
    return alone.select(
        "campaign_id", "impression_day", *(F.lit(None).cast("date").alias(c) for c in keys[2:]), "impressions", "cost",
        F.lit(0).cast("bigint").alias("clicks"), nothing.alias("click_cost"), nothing.alias("click_amount"),
    ).unionByName(by_click)


def store_pair_summary(t: AdTables, path: str) -> DataFrame:
    """Write the summary of all events to ``path``, replacing an earlier one, and read it."""
    pair_summary(t).repartitionByRange("campaign_id", "impression_day").write.mode("overwrite").parquet(path)
    return t.impressions.sparkSession.read.parquet(path)


def trailing_windows(summary: DataFrame, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """window_start and window_end of the given numbers of days up to each day with an impression."""
    days = summary.select("impression_day").distinct()
    return days.select(F.date_add("impression_day", 1).alias("window_end"), F.explode(F.array(*map(F.lit, lengths))).alias("days")).select(
        F.expr("date_sub(window_end, days)").alias("window_start"), "window_end"
    )


def campaign_totals(summary: DataFrame, campaigns: DataFrame, windows: DataFrame) -> DataFrame:
    """Impressions, clicks and spend of known campaigns in each window (window_start, window_end), end excluded.

    The figures are those of the pair reports. Only the summary is read, and only
    windows and campaigns with an impression have a row. Each window meets the
    days it covers, so its work is that of a grouped sum over them.
    """
    covered = windows.distinct().where("window_start < window_end").withColumn("impression_day", F.explode(F.expr("sequence(window_start, date_sub(window_end, 1))")))
    cells = summary.join(covered, "impression_day").where("click_day IS NULL OR (click_day >= window_start AND click_day < window_end)")
    # The first click day in the window takes back the impression that stood alone.
    first = F.col("click_day").isNotNull() & (F.col("day_before").isNull() | (F.col("day_before") < F.col("window_start")))
    sign = F.when(F.col("click_day").isNull(), 1).when(first, -1).otherwise(0)
    return (
        cells.groupBy("window_start", "window_end", "campaign_id").agg(
            F.sum(F.col("impressions") * sign + F.col("clicks")).alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum(F.col("cost") * sign + F.col("click_cost")).cast(MONEY).alias("impression_spend"),
            F.sum("click_amount").cast(MONEY).alias("click_spend"),
        )
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .select("window_start", "window_end", "campaign_id", "impressions", "clicks", "impression_spend", "click_spend")
    )


def windows_of(spark: SparkSession, bounds: Sequence[tuple]) -> DataFrame:
    """A list of windows from pairs of dates, the second excluded."""
    return spark.createDataFrame(list(bounds), "window_start date, window_end date")
