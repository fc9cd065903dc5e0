"""The seven core reports over one window.

All of them count impression-click *pairs* (see :mod:`adpulse.operators.pairs`):
an impression with several windowed clicks is counted, and its cost summed,
once per click. Reports four and five instead window only the clicks and take
their impressions from any time. Every report aggregates the events by id
first and joins the small dimension tables afterwards, so the dimension joins
see one row per campaign, user or location rather than one per event.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import metrics as M
from adpulse.functions.device import in_domain, normalized_device
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow
from adpulse.operators.pairs import campaign_pair_totals, click_matches, pair_rows, sum_matches, sum_pairs
from adpulse.sources.tables import AdTables

REPORT_NAMES = (
    "q1_top_campaign_ctr",
    "q2_top_advertisers_by_spend",
    "q3_campaign_cost_efficiency",
    "q4_top_locations_by_click_revenue",
    "q5_top_users_by_clicks",
    "q6_campaigns_near_budget_exhaustion",
    "q7_device_ctr_optional",
)


def campaign_totals(t: AdTables, window: ReportWindow) -> DataFrame:
    """Pair totals per stored campaign id, shared by the reports of one run."""
    return t.shared(("campaign_pairs", window), lambda: campaign_pair_totals(t.impressions, t.clicks, window))


def user_totals(t: AdTables, window: ReportWindow) -> DataFrame:
    """Windowed click matches per impression user id, shared by the reports of one run."""
    return t.shared(
        ("user_matches", window),
        lambda: sum_matches(click_matches(t.clicks, t.impressions, window, keep=("user_id",)), "user_id"),
    )


def known_campaign_totals(t: AdTables, window: ReportWindow) -> DataFrame:
    """Pair totals of campaigns present in ``campaigns`` (unknown ids dropped)."""
    camp = t.campaigns.select("campaign_id", "campaign_name", "advertiser_id")
    return campaign_totals(t, window).join(camp, "campaign_id")


def campaign_ctr(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Impressions, clicks and CTR of every known campaign with a pair in the window."""
    tot = known_campaign_totals(t, window)
    return tot.select(
        "campaign_id",
        "campaign_name",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        M.ctr_pct("clicks", "impressions").alias("ctr_pct"),
    )


def top_campaign_ctr(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, k: int = 5) -> DataFrame:
    """The ``k`` campaigns with the highest click-through rate.

    Ties beyond the reference order (ctr, clicks, impressions) go to the lower
    campaign id.
    """
    return campaign_ctr(t, window).orderBy(
        F.desc("ctr_pct"), F.desc("clicks"), F.desc("impressions"), F.asc("campaign_id")
    ).limit(k)


def top_advertisers_by_spend(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Advertisers ranked by impression spend, with their pairs, clicks and CTR.

    Campaign totals are rolled up by advertiser before the advertiser names are
    attached; an advertiser with no pair in the window is absent.
    """
    by_adv = sum_pairs(known_campaign_totals(t, window), "advertiser_id")
    adv = t.advertisers.select("advertiser_id", "advertiser_name")
    return (
        by_adv.join(adv, "advertiser_id")
        .select(
            "advertiser_id",
            "advertiser_name",
            M.money("impression_cost").alias("total_impression_spend"),
            F.col("impressions").cast("bigint").alias("impressions"),
            F.col("clicks").cast("bigint").alias("clicks"),
            M.ctr_pct("clicks", "impressions").alias("ctr_pct"),
        )
        .orderBy(F.desc_nulls_last("total_impression_spend"), F.desc("clicks"), F.asc("advertiser_id"))
    )


def cost_columns(prefix_id: str = "campaign_id") -> list:
    """Counts, spend, CPC and CPM from pair totals, zero-filling idle rows."""
    return [
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        M.money("impression_cost", zero_fill=True).alias("impression_spend"),
        M.money("click_amount", zero_fill=True).alias("click_spend"),
        M.avg_cpc("click_amount", F.coalesce(F.col("clicks"), F.lit(0))).alias("avg_cpc"),
        M.cpm("impression_cost", F.coalesce(F.col("impressions"), F.lit(0))).alias("cpm"),
    ]


def campaign_cost_efficiency(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Spend, CPC and CPM of every campaign, idle ones with zeros, by campaign id."""
    tot = campaign_totals(t, window)
    camp = t.campaigns.select("campaign_id", "campaign_name")
    return (
        camp.join(tot, "campaign_id", "left")
        .select("campaign_id", "campaign_name", *cost_columns())
        .orderBy("campaign_id")
    )


def user_click_totals(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Clicks and click revenue in the window of every known user.

    Clicks are windowed, their impressions are of any time. Totals are formed
    per user id before the ``users`` join drops NULL and unknown users.
    """
    per_user = user_totals(t, window)
    users = t.users.select("user_id")
    return per_user.join(users, "user_id").select(
        "user_id",
        F.col("clicks").cast("bigint").alias("total_clicks"),
        M.money("click_amount").alias("generated_click_revenue"),
    )


def top_users_by_clicks(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, k: int = 10) -> DataFrame:
    """The ``k`` users with the most clicks (repeat clicks each count)."""
    return user_click_totals(t, window).orderBy(
        F.desc("total_clicks"), F.desc_nulls_last("generated_click_revenue"), F.asc("user_id")
    ).limit(k)


def located_user_matches(t: AdTables, window: ReportWindow, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per user (and ``keep`` keys): windowed click matches, with the user's known location."""
    if keep:
        per_user = sum_matches(
            click_matches(t.clicks, t.impressions, window, keep=("user_id", *keep)), "user_id", *keep
        )
    else:
        per_user = user_totals(t, window)
    users = t.users.select("user_id", "location_id").filter(F.col("location_id").isNotNull())
    return per_user.join(users, "user_id")


def location_click_totals(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per known location: windowed click matches and their amount (NULL when all NULL)."""
    by_loc = sum_matches(located_user_matches(t, window), "location_id")
    loc = t.locations.select("location_id", "location_name")
    return by_loc.join(loc, "location_id")


def top_locations_by_click_revenue(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, k: int = 10) -> DataFrame:
    """The ``k`` locations whose users' windowed clicks earned the most."""
    return (
        location_click_totals(t, window)
        .select(
            "location_id",
            "location_name",
            M.money("click_amount").alias("total_click_revenue"),
            F.col("clicks").cast("bigint").alias("total_clicks"),
        )
        .orderBy(F.desc_nulls_last("total_click_revenue"), F.desc("total_clicks"), F.asc("location_id"))
        .limit(k)
    )


def campaign_budget_usage(t: AdTables) -> DataFrame:
    """Budget consumed by the campaign's own budget columns, for every campaign."""
    return t.campaigns.select(
        "campaign_id",
        "budget",
        "remaining_budget",
        M.budget_spent().alias("spent_from_budget_column"),
        M.budget_used_pct().alias("budget_used_pct"),
    )


def campaigns_near_budget_exhaustion(
    t: AdTables, window: ReportWindow = DEFAULT_WINDOW, threshold_pct: float = 80
) -> DataFrame:
    """Campaigns whose rounded budget use is strictly above ``threshold_pct``.

    The selection uses the stored budget columns whatever the window; the
    window decides only the realized spend attached to each campaign.
    """
    camp = t.campaigns.select(
        "campaign_id",
        "campaign_name",
        "budget",
        "remaining_budget",
        M.budget_spent().alias("spent_from_budget_column"),
        M.budget_used_pct().alias("budget_used_pct"),
    ).filter(F.col("budget_used_pct") > F.lit(Decimal(str(threshold_pct))))
    tot = campaign_totals(t, window)
    return (
        camp.join(tot, "campaign_id", "left")
        .select(
            "campaign_id",
            "campaign_name",
            "budget",
            "remaining_budget",
            "spent_from_budget_column",
            "budget_used_pct",
            M.money("impression_cost", zero_fill=True).alias("realized_impression_spend"),
            M.money("click_amount", zero_fill=True).alias("realized_click_spend"),
        )
        .orderBy(F.desc("budget_used_pct"), F.asc("remaining_budget"), F.asc("campaign_id"))
    )


def device_pair_rows(t: AdTables, window: ReportWindow, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair rows with the normalized device type; rows outside the domain dropped.

    Fails while the plan is built when ``impressions`` has no ``device_type``.
    """
    rows = pair_rows(t.impressions, t.clicks, window, keep=("device_type", *keep))
    return rows.withColumn("device_type", normalized_device("device_type")).filter(in_domain("device_type"))


def device_ctr(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Click-through rate per device type, highest first."""
    tot = sum_pairs(device_pair_rows(t, window), "device_type")
    return tot.select(
        "device_type",
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        M.ctr_pct("clicks", "impressions").alias("ctr_pct"),
    ).orderBy(F.desc("ctr_pct"), F.asc("device_type"))


REPORTS = {
    "q1_top_campaign_ctr": top_campaign_ctr,
    "q2_top_advertisers_by_spend": top_advertisers_by_spend,
    "q3_campaign_cost_efficiency": campaign_cost_efficiency,
    "q4_top_locations_by_click_revenue": top_locations_by_click_revenue,
    "q5_top_users_by_clicks": top_users_by_clicks,
    "q6_campaigns_near_budget_exhaustion": campaigns_near_budget_exhaustion,
    "q7_device_ctr_optional": device_ctr,
}
