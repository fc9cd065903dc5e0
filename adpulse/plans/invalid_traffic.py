"""Clicks that look automated or accidental, and campaign totals without them.

Each click is tested against what people can do (a click follows its impression, a
second click moments later is a slip) and its user against what others do: clicks
crowded into minutes, and a click-through rate far above the usual one. The usual
rate is a median over groups of users, which a few robots cannot move however many
impressions they cause, and a user needs more clicks than chance explains at that
rate. So people who see many ads, and click on their share of them, are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import metrics as M
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window
from adpulse.sources.tables import AdTables

REASONS = ("early", "repeated", "burst", "rate", "unknown_user")
USER_GROUPS = 101


def bursts(clicks: DataFrame, minutes: int, least: int) -> DataFrame:
    """user_id and ``minute`` of clicks that lie within ``minutes`` minutes with ``least`` clicks of the user.

    Clicks are counted by minute first, so a robot's million clicks are few rows.
    """
    counted = clicks.where("user_id IS NOT NULL").groupBy("user_id", F.expr("unix_seconds(click_time) div 60").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_id").orderBy("minute")
    ending = counted.withColumn("recent", F.sum("n").over(order.rangeBetween(1 - minutes, 0)))
    return ending.withColumn("most", F.max("recent").over(order.rangeBetween(0, minutes - 1))).where(F.col("most") >= least).select("user_id", "minute")


def unusual_users(impressions: DataFrame, clicks: DataFrame, least: int, deviations: float) -> DataFrame:
    """user_id of users who click on far more of their impressions than others do.

    Such a user has clicked at least ``least`` impressions, and ``deviations``
    standard deviations more than the usual rate gives.
    """
    clicked = clicks.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count_distinct("impression_id").alias("clicked"))
    users = (
        impressions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("shown"))
        .join(clicked, "user_id", "left").fillna(0, ["clicked"])
    )
    groups = users.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("part")).agg((F.sum("clicked") / F.sum("shown")).alias("rate"))
    usual = groups.agg(F.median("rate").alias("usual"))
    expected = F.col("shown") * F.col("usual")
    return (
        users.where(F.col("clicked") >= least).withColumn("one", F.lit(1)).join(usual.withColumn("one", F.lit(1)), "one")
        .where(F.col("clicked") > expected + deviations * F.sqrt(expected)).select("user_id")
    )


def judged_clicks(
    t: AdTables, window: ReportWindow = DEFAULT_WINDOW, repeat_seconds: int = 10, burst_minutes: int = 10, burst_clicks: int = 10,
    least_clicks: int = 10, deviations: float = 6.0,
) -> DataFrame:
    """Every click in the window whose impression is known, with a flag for each reason to doubt it.

    early: it is stamped before its impression. repeated: the impression was clicked
    at most ``repeat_seconds`` before. burst: its user clicked ``burst_clicks`` times
    within ``burst_minutes``. rate: its user clicks far more often than others
    (:func:`unusual_users`). unknown_user: its user is in no table. Replayed rows
    count once; anonymous clicks are judged by the first two alone.
    """
    shown = t.impressions.select("impression_id", "campaign_id", "user_id", "impression_time").dropDuplicates(["impression_id"])
    clicks = in_window(t.clicks, "click_time", window).select("click_id", "impression_id", "click_time", "cpc_amount").dropDuplicates(["click_id"])
    found = clicks.join(shown, "impression_id")
    windowed = in_window(t.impressions, "impression_time", window).select("impression_id", "user_id").dropDuplicates(["impression_id"])

    before = F.lag("click_time").over(Window.partitionBy("impression_id").orderBy("click_time", "click_id"))
    found = found.withColumns({"early": F.col("click_time") < F.col("impression_time"), "since": F.col("click_time").cast("double") - before.cast("double")})
    found = found.withColumns({"repeated": F.coalesce(F.col("since") <= repeat_seconds, F.lit(False)), "minute": F.expr("unix_seconds(click_time) div 60")})
    marked = (
        found.join(bursts(found, burst_minutes, burst_clicks).withColumn("burst", F.lit(True)), ["user_id", "minute"], "left")
        .join(unusual_users(windowed, found, least_clicks, deviations).withColumn("rate", F.lit(True)), "user_id", "left")
        .join(t.users.select("user_id").distinct().withColumn("known", F.lit(True)), "user_id", "left")
        .withColumn("unknown_user", F.col("user_id").isNotNull() & F.col("known").isNull())
    )
    return marked.select(
        "click_id", "impression_id", "campaign_id", "user_id", "click_time", "cpc_amount", *(F.coalesce(reason, F.lit(False)).alias(reason) for reason in REASONS)
    )


def invalid_click_traffic(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, **limits) -> DataFrame:
    """Clicks and click spend of each campaign, with and without doubtful clicks.

    One row per known campaign with a click in the window. ``early`` to
    ``unknown_user`` count its doubtful clicks by reason; a click may have several.
    """
    valid = ~F.greatest(*REASONS)
    return (
        judged_clicks(t, window, **limits).groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias("clicks"), F.sum("cpc_amount").alias("amount"),
            F.count_if(valid).alias("valid_clicks"), F.sum(F.when(valid, F.col("cpc_amount"))).alias("valid_amount"),
            *(F.count_if(reason).alias(reason) for reason in REASONS),
        )
        .join(t.campaigns.select("campaign_id", "campaign_name"), "campaign_id")
        .select(
            "campaign_id", "campaign_name", "clicks", "valid_clicks", M.money("amount", zero_fill=True).alias("click_spend"),
            M.money("valid_amount", zero_fill=True).alias("valid_click_spend"), *REASONS,
        )
    )
