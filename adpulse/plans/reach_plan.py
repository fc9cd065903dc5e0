"""Which campaigns together reach the most users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window
from adpulse.session import materialize
from adpulse.sources.tables import AdTables


def _users_by_campaign(audiences: DataFrame) -> DataFrame:
    return audiences.select(F.explode("campaigns").alias("campaign_id"), "users").groupBy("campaign_id").agg(F.sum("users").alias("users"))


def incremental_reach_plan(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, k: int = 10) -> DataFrame:
    """Up to ``k`` campaigns, each chosen for the most users that those before it missed.

    Of equal campaigns the one with the lowest id is chosen; the plan ends early when
    none adds a user. reach counts all users of a campaign, added_users the new ones
    and total_reach those reached so far.

    Users who saw the same campaigns are one stored row with their number. A step
    leaves out the rows that hold a chosen campaign and counts the rest, so it joins
    nothing and shuffles one row per campaign and task.
    """
    spark = t.impressions.sparkSession
    seen = in_window(t.impressions, "impression_time", window).where("user_id IS NOT NULL").select("user_id", "campaign_id")
    audiences = materialize(
        seen.join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("user_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))
        .groupBy("campaigns").agg(F.count(F.lit(1)).alias("users"))
    )
    added: dict[int, int] = {}
    while len(added) < k:
        missed = audiences.where(~F.arrays_overlap("campaigns", F.lit(list(added)).cast("array<bigint>"))) if added else audiences
        best = _users_by_campaign(missed).orderBy(F.desc("users"), "campaign_id").first()
        if best is None:
            break
        added[best.campaign_id] = best.users
    reach = dict(_users_by_campaign(audiences).where(F.col("campaign_id").isin(list(added))).collect()) if added else {}
    rows, total = [], 0
    for step, (campaign, users) in enumerate(added.items(), 1):
        total += users
        rows.append((step, campaign, reach[campaign], users, total))
    return spark.createDataFrame(rows, "step bigint, campaign_id bigint, reach bigint, added_users bigint, total_reach bigint")
