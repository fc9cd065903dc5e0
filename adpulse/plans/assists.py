"""Credit for campaigns that prepare clicks on other campaigns of their advertiser."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window
from adpulse.session import job_dir
from adpulse.sources.tables import AdTables


def campaign_assisted_clicks(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, lookback: timedelta = timedelta(days=7)) -> DataFrame:
    """Clicks in the window on each known campaign, and clicks that it assisted.

    A campaign assists a click on another campaign of its advertiser if the user saw
    it less than or just ``lookback`` before, and earlier than the click. Clicks
    without a user count for nobody. Replayed rows count once.

    Time is cut into slices as long as ``lookback``, so the time before a click spans
    its own slice and the one before. Of a campaign's impressions on a user, the
    first of the one slice and the last of the other tell whether any lies there.
    So each click meets one row for a campaign, however often its user saw it.
    """
    length = lookback // timedelta(microseconds=1)
    if length <= 0:
        raise ValueError(f"lookback must be positive, not {lookback}")

    def slice_of(time: str) -> Column:
        return F.col(time) - F.pmod(F.col(time), F.lit(length))

    campaigns = t.campaigns.select("campaign_id", "advertiser_id")
    served = t.impressions.where("user_id IS NOT NULL")
    # A stored table has a known size, by which Spark chooses how to filter impressions.
    clicks_dir = job_dir(t.clicks.sparkSession, "clicks-to-credit")
    (
        in_window(t.clicks, "click_time", window).select("click_id", "impression_id", F.unix_micros("click_time").alias("at"))
        .join(served.select("impression_id", "user_id", "campaign_id"), "impression_id").dropDuplicates(["click_id"])
        .join(campaigns, "campaign_id").select("campaign_id", "advertiser_id", "user_id", "at", slice_of("at").alias("slice"))
        .write.parquet(clicks_dir)
    )
    clicks = t.clicks.sparkSession.read.parquet(clicks_dir)

    seen = (
        in_window(served, "impression_time", ReportWindow(window.start - lookback, window.end))
        .select("user_id", "campaign_id", F.unix_micros("impression_time").alias("time"))
        .join(clicks.select("user_id").distinct(), "user_id", "left_semi").join(campaigns, "campaign_id")
    )
    time, none = F.col("time"), F.lit(None).cast("long")
    slices = F.array(
        F.struct(slice_of("time").alias("slice"), time.alias("first"), none.alias("last_before")),
        F.struct((slice_of("time") + length).alias("slice"), none.alias("first"), time.alias("last_before")),
    )
    seen = (
        seen.select("user_id", "advertiser_id", F.col("campaign_id").alias("assisting"), F.inline(slices))
        .groupBy("user_id", "advertiser_id", "assisting", "slice").agg(F.min("first").alias("first"), F.max("last_before").alias("last_before"))
    )
    assists = clicks.join(seen, ["user_id", "advertiser_id", "slice"]).where(
        (F.col("assisting") != F.col("campaign_id")) & ((F.col("first") < F.col("at")) | (F.col("last_before") >= F.col("at") - length))
    )
    own = clicks.select("campaign_id", F.lit(1).alias("own"), F.lit(0).alias("assisted"))
    return own.union(assists.select("assisting", F.lit(0), F.lit(1))).groupBy("campaign_id").agg(
        F.sum("own").alias("own_clicks"), F.sum("assisted").alias("assisted_clicks")
    )
