"""Where ads were served, and how campaigns share and wear out their audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import metrics as M
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window
from adpulse.operators.pairs import click_matches
from adpulse.sources.tables import AdTables


def served_location_revenue(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Windowed clicks and their revenue by the location in which the ad was served.

    Clicks meet impressions first, so only the locations of clicked impressions
    are looked up; a replayed location row counts once.
    """
    clicks = click_matches(t.clicks, t.impressions, window, ("impression_id",))
    per_impression = clicks.groupBy("impression_id").agg(F.sum("clicks").alias("clicks"), F.sum("click_amount").alias("amount"))
    served = per_impression.join(t.table("impression_locations"), "impression_id").dropDuplicates(["impression_id"])
    totals = served.groupBy("location_id").agg(F.sum("clicks").alias("total_clicks"), F.sum("amount").alias("amount"))
    return totals.join(t.locations, "location_id").select(
        "location_id", "location_name", "total_clicks", M.money("amount", zero_fill=True).alias("click_revenue")
    )


def user_location_drift(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Users who were shown ads away from their stored location, and how often.

    Impressions are counted per user and location before users are joined, so a
    very active user is a few rows there.
    """
    shown = in_window(t.impressions, "impression_time", window).where("user_id IS NOT NULL").select("impression_id", "user_id")
    served = t.table("impression_locations").where("location_id IS NOT NULL")
    counted = (
        shown.join(served, "impression_id").dropDuplicates(["impression_id"])
        .groupBy("user_id", "location_id").agg(F.count(F.lit(1)).alias("n"))
    )
    home = t.users.where("location_id IS NOT NULL").select("user_id", F.col("location_id").alias("home_location_id"))
    away = F.col("location_id") != F.col("home_location_id")
    return (
        counted.join(home, "user_id").groupBy("user_id", "home_location_id")
        .agg(
            F.sum("n").alias("impressions"),
            F.coalesce(F.sum(F.when(away, F.col("n"))), F.lit(0)).alias("away_impressions"),
            F.count(F.when(away, 1)).alias("away_locations"),
        )
        .where("away_impressions > 0")
    )


def campaign_audience_overlap(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Users that two campaigns of one advertiser both reached, for all such pairs.

    Each user's campaigns of one advertiser meet each other, never its other
    users, so work grows with the reach and not with its square.
    """
    reached = (
        in_window(t.impressions, "impression_time", window).where("user_id IS NOT NULL").select("campaign_id", "user_id").distinct()
        .join(t.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")
    )
    reach = reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reach"))
    a, b = (reached.withColumnRenamed("campaign_id", f"campaign_id_{side}") for side in "ab")
    shared = (
        a.join(b, ["user_id", "advertiser_id"]).where("campaign_id_a < campaign_id_b")
        .groupBy("advertiser_id", "campaign_id_a", "campaign_id_b").agg(F.count(F.lit(1)).alias("shared_users"))
    )
    for side in "ab":
        shared = shared.join(reach.withColumnsRenamed({"campaign_id": f"campaign_id_{side}", "reach": f"reach_{side}"}), f"campaign_id_{side}")
    either = F.col("reach_a") + F.col("reach_b") - F.col("shared_users")
    return shared.select(
        "advertiser_id", "campaign_id_a", "campaign_id_b", "reach_a", "reach_b", "shared_users",
        M.ctr_pct(F.col("shared_users"), either).alias("overlap_pct"),
    )


def campaign_exposure_response(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Click-through rate of each campaign by how often the user had seen it in the window.

    Impressions are numbered per campaign and user, so a busy campaign spreads
    over its users.
    """
    shown = in_window(t.impressions, "impression_time", window).where("user_id IS NOT NULL")
    clicked = in_window(t.clicks, "click_time", window).select("impression_id", F.lit(1).alias("clicked")).distinct()
    seen = Window.partitionBy("campaign_id", "user_id").orderBy("impression_time", "impression_id")
    numbered = (
        shown.select("impression_id", "campaign_id", "user_id", "impression_time").distinct()
        .join(clicked, "impression_id", "left").withColumn("exposure", F.row_number().over(seen).cast("long"))
    )
    totals = numbered.groupBy("campaign_id", "exposure").agg(F.count(F.lit(1)).alias("impressions"), F.count("clicked").alias("clicked_impressions"))
    return totals.withColumn("ctr_pct", M.ctr_pct("clicked_impressions", "impressions"))
