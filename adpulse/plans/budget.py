"""Budget pacing, threshold crossings, spend reconciliation and click timing."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import metrics as M
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window, utc_date
from adpulse.operators.pairs import pair_rows, sum_pairs, windowed_click_stats
from adpulse.operators.ranking import count_values, value_at_rank_counted
from adpulse.session import materialize
from adpulse.sources.tables import AdTables


def daily_spend(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per known campaign and UTC day: pair spend (impression cost plus click amount)."""
    rows = pair_rows(t.impressions, t.clicks, window, derive={"day": utc_date("impression_time")})
    spend = F.coalesce(F.col("impression_cost"), F.lit(0)) + F.coalesce(F.col("click_amount"), F.lit(0))
    daily = rows.groupBy("campaign_id", "day").agg(F.sum(spend).cast("decimal(23,4)").alias("day_spend"))
    return daily.join(t.campaigns.select("campaign_id", "budget"), "campaign_id")


def budget_pacing_daily(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily and cumulative realized spend of each known campaign, as a share of budget.

    The running sum is a window over daily totals (at most one row per
    campaign and day).
    """
    upto = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    paced = daily_spend(t, window).withColumn("cumulative_spend", F.sum("day_spend").over(upto).cast("decimal(23,4)"))
    return paced.select(
        "campaign_id",
        "day",
        "day_spend",
        "cumulative_spend",
        M.pct_of("cumulative_spend", "budget").alias("cumulative_pct"),
        "budget",
    )


def campaign_cpa_by_day(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per known campaign and UTC day of the impression: cost per click and per
    thousand impressions, and the day's spend as a share of the campaign budget.

    Day spend is impression cost plus click amount of the day's pairs, the
    same amount that :func:`budget_pacing_daily` accumulates.
    """
    from adpulse.plans.reports import cost_columns

    rows = pair_rows(t.impressions, t.clicks, window, derive={"day": utc_date("impression_time")})
    tot = sum_pairs(rows, "campaign_id", "day").join(t.campaigns.select("campaign_id", "budget"), "campaign_id")
    spend = F.coalesce(F.col("impression_cost"), F.lit(0)) + F.coalesce(F.col("click_amount"), F.lit(0))
    return tot.select(
        "campaign_id",
        "day",
        *cost_columns(),
        M.pct_of(spend, "budget").alias("budget_share_pct"),
    )


def budget_threshold_crossing_day(
    t: AdTables, window: ReportWindow = DEFAULT_WINDOW, threshold_pct: float = 80
) -> DataFrame:
    """First day on which a campaign's cumulative spend exceeds ``threshold_pct`` of budget."""
    paced = budget_pacing_daily(t, window).filter(F.col("budget") > 0)
    crossed = paced.filter(F.col("cumulative_spend") * 100 > F.lit(Decimal(str(threshold_pct))) * F.col("budget"))
    return crossed.groupBy("campaign_id").agg(
        F.min("day").alias("crossing_day"),
        F.min_by("cumulative_spend", "day").alias("cumulative_spend"),
        F.first("budget").alias("budget"),
    )


def campaign_spend_reconciliation(t: AdTables) -> DataFrame:
    """Budget-column spend against all-time event spend, per campaign."""
    clicks = windowed_click_stats(t.clicks, None)
    per_imp = t.impressions.select("impression_id", "campaign_id", "impression_cost").join(
        clicks, "impression_id", "left"
    )
    events = per_imp.groupBy("campaign_id").agg(
        F.sum("impression_cost").alias("imp"), F.sum("click_amount").alias("clk")
    )
    imp = M.exact_money("imp")
    clk = M.exact_money("clk")
    spent = (F.col("budget") - F.col("remaining_budget")).cast("decimal(15,2)")
    return (
        t.campaigns.select("campaign_id", "budget", "remaining_budget")
        .join(events, "campaign_id", "left")
        .select(
            "campaign_id",
            spent.alias("budget_spent"),
            imp.alias("impression_spend"),
            clk.alias("click_spend"),
            (spent - imp - clk).cast("decimal(24,4)").alias("gap"),
        )
    )


def click_delays(t: AdTables) -> DataFrame:
    """Distinct clicks matched to distinct impressions, with the delay in microseconds."""
    # Replays go after the join, when only the clicked impressions are left.
    imps = t.impressions.select("impression_id", "campaign_id", "impression_time")
    clk = t.clicks.select("impression_id", "click_id", "click_time")
    return clk.join(imps, "impression_id").dropDuplicates(["click_id"]).select(
        "campaign_id", (F.unix_micros("click_time") - F.unix_micros("impression_time")).alias("delay_us")
    )


def click_delay_stats(t: AdTables) -> DataFrame:
    """Per campaign: matched clicks and minimum, median and maximum click delay in seconds.

    The median is the ceil(n/2)-th smallest delay, found exactly by
    :func:`adpulse.operators.ranking.value_at_rank`.
    """
    counted = materialize(count_values(click_delays(t), "campaign_id", "delay_us"))
    summary = counted.groupBy("campaign_id").agg(
        F.sum("_cnt").alias("clicks"),
        F.min("delay_us").alias("min_us"),
        F.max("delay_us").alias("max_us"),
        F.sum(F.when(F.col("delay_us") < 0, F.col("_cnt")).otherwise(0)).alias("negative_delays"),
    )
    targets = summary.select("campaign_id", F.ceil(F.col("clicks") / 2).cast("bigint").alias("rank"))
    median = value_at_rank_counted(counted, "campaign_id", "delay_us", "_cnt", targets).select(
        "campaign_id", F.col("delay_us").alias("median_us")
    )
    secs = lambda c: (F.col(c) / F.lit(1_000_000.0)).cast("double")
    return summary.join(median, "campaign_id", "left").select(
        "campaign_id",
        F.col("clicks").cast("bigint").alias("clicks"),
        secs("min_us").alias("min_delay_s"),
        secs("median_us").alias("median_delay_s"),
        secs("max_us").alias("max_delay_s"),
        F.col("negative_delays").cast("bigint").alias("negative_delays"),
    )


def approx_cpc_quantiles(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile of click price per campaign.

    Distinct windowed clicks credited to their impression's campaign; the GK
    sketch has rank error at most ``1 / accuracy`` of the clicks.
    """
    imps = t.impressions.select("impression_id", "campaign_id")
    amounts = (
        in_window(t.clicks, "click_time", window)
        .filter(F.col("cpc_amount").isNotNull())
        .join(imps, "impression_id")
        .dropDuplicates(["click_id"])
        .select("campaign_id", F.col("cpc_amount").cast("double").alias("cpc"))
    )
    q = amounts.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.percentile_approx("cpc", [0.5, 0.95], accuracy).alias("q")
    )
    return q.select("campaign_id", "clicks", F.col("q")[0].alias("cpc_p50"), F.col("q")[1].alias("cpc_p95"))


def campaign_budget_runout(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Days that each campaign's remaining budget lasts at the window's rate of spend.

    0 when the budget is used up; NULL when it is unknown or the campaign spent
    nothing in the window.
    """
    spent = sum_pairs(pair_rows(t.impressions, t.clicks, window), "campaign_id")
    spend = F.coalesce("impression_cost", F.lit(0)) + F.coalesce("click_amount", F.lit(0))
    days = F.lit(Decimal(window.length() // timedelta(seconds=1)) / 86_400)
    left = M.ratio(F.col("remaining_budget") * days, F.col("window_spend"), 2, "decimal(22,2)")
    return (
        t.campaigns.select("campaign_id", "remaining_budget").join(spent, "campaign_id", "left")
        .withColumn("window_spend", spend.cast("decimal(23,4)"))
        .select(
            "campaign_id",
            "remaining_budget",
            "window_spend",
            F.when(F.col("remaining_budget") <= 0, F.lit(0)).when(F.col("window_spend") > 0, left).cast("decimal(22,2)").alias("days_left"),
        )
    )
