"""Breakdowns of the pair counts by day, hour, device, location and advertiser.

All of them start from :func:`adpulse.operators.pairs.pair_rows` (one row
per windowed impression row, weighted by its pairs) or from the click matches
of the click-only window rule, aggregate by ids first and attach dimension
columns afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import metrics as M
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window, utc_date
from adpulse.operators.pairs import (
    click_attribution,
    click_matches,
    impression_click_pairs,
    pair_rows,
    sum_matches,
    sum_pairs,
)
from adpulse.plans.reports import cost_columns, device_pair_rows, located_user_matches
from adpulse.sources.tables import AdTables, declared


def _counts() -> list[Column]:
    return [
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
    ]


def _known(t: AdTables, totals: DataFrame) -> DataFrame:
    """Keep totals of campaigns present in ``campaigns`` and attach their advertiser."""
    return totals.join(t.campaigns.select("campaign_id", "advertiser_id"), "campaign_id")


def windowed_impressions(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every impressions row inside the window, unchanged."""
    return declared(in_window(t.impressions, "impression_time", window), "impressions")


def pairs(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each windowed impression row with each of its windowed clicks, or alone."""
    return impression_click_pairs(t.impressions, t.clicks, window)


def attributed_clicks(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each windowed click row with each impression row of its id, of any time."""
    return click_attribution(t.clicks, t.impressions, window)


def enriched_clicks(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Attributed clicks with campaign, advertiser and location names attached.

    Dimension lookups are left joins, so no click is lost to an unknown id.
    The dimension tables are small reference tables, broadcast by the
    optimizer when their measured size is under the broadcast threshold;
    ``users`` grows with the data and joins by shuffle when it is large, with
    adaptive execution splitting a hot user's partition.
    """
    rows = attributed_clicks(t, window)
    camp = t.campaigns.select("campaign_id", "campaign_name", "advertiser_id")
    adv = t.advertisers.select("advertiser_id", "advertiser_name")
    users = t.users.select("user_id", "location_id")
    loc = t.locations.select("location_id", "location_name")
    return (
        rows.join(camp, "campaign_id", "left")
        .join(adv, "advertiser_id", "left")
        .join(users, "user_id", "left")
        .join(loc, "location_id", "left")
        .select(
            "click_id", "impression_id", "click_time", "cpc_amount", "campaign_id", "user_id",
            "impression_time", "campaign_name", "advertiser_id", "advertiser_name", "location_id",
            "location_name",
        )
    )


def campaign_ctr_by_device(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pairs, clicks and CTR per known campaign and normalized device type."""
    tot = sum_pairs(device_pair_rows(t, window), "campaign_id", "device_type")
    tot = tot.join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
    return tot.select("campaign_id", "device_type", *_counts(), M.ctr_pct("clicks", "impressions").alias("ctr_pct"))


def campaign_daily_performance(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per stored campaign id and UTC day of the impression: pairs, spend and CTR."""
    rows = pair_rows(t.impressions, t.clicks, window, derive={"day": utc_date("impression_time")})
    tot = sum_pairs(rows, "campaign_id", "day")
    return tot.select(
        "campaign_id",
        "day",
        *_counts(),
        M.money("impression_cost", zero_fill=True).alias("impression_spend"),
        M.money("click_amount", zero_fill=True).alias("click_spend"),
        M.ctr_pct("clicks", "impressions").alias("ctr_pct"),
    )


def advertiser_daily_spend(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Impression and click spend per advertiser of a known campaign and UTC day."""
    rows = pair_rows(t.impressions, t.clicks, window, derive={"day": utc_date("impression_time")})
    per_campaign = _known(t, sum_pairs(rows, "campaign_id", "day"))
    tot = sum_pairs(per_campaign, "advertiser_id", "day")
    imp = F.coalesce(F.col("impression_cost"), F.lit(0))
    clk = F.coalesce(F.col("click_amount"), F.lit(0))
    return tot.select(
        "advertiser_id",
        "day",
        M.money(imp).alias("impression_spend"),
        M.money(clk).alias("click_spend"),
        M.money(imp + clk, out_type="decimal(23,2)").alias("total_spend"),
    )


def advertiser_totals(t: AdTables, window: ReportWindow) -> DataFrame:
    """Pair totals per advertiser id of known campaigns."""
    rows = pair_rows(t.impressions, t.clicks, window)
    return sum_pairs(_known(t, sum_pairs(rows, "campaign_id")), "advertiser_id")


def advertiser_cost_efficiency(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Spend, CPC and CPM of every advertiser, idle ones with zeros."""
    adv = t.advertisers.select("advertiser_id")
    return adv.join(advertiser_totals(t, window), "advertiser_id", "left").select("advertiser_id", *cost_columns())


def device_cost_efficiency(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Spend, CPC and CPM per normalized device type."""
    return sum_pairs(device_pair_rows(t, window), "device_type").select("device_type", *cost_columns())


def location_ctr(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pairs, clicks and CTR per known location of the impression's user."""
    per_user = sum_pairs(pair_rows(t.impressions, t.clicks, window, keep=("user_id",)), "user_id")
    users = t.users.select("user_id", "location_id").filter(F.col("location_id").isNotNull())
    located = per_user.join(users, "user_id").join(t.locations.select("location_id"), "location_id", "left_semi")
    tot = sum_pairs(located, "location_id")
    return tot.select("location_id", *_counts(), M.ctr_pct("clicks", "impressions").alias("ctr_pct"))


def _whole_total(col: str) -> Column:
    """Sum of ``col`` over all rows of a small, already aggregated result."""
    return F.sum(col).over(Window.partitionBy())


def location_revenue_share(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each known location's click revenue and its share of all located revenue.

    The share's denominator is a window over the per-location totals, which
    have at most one row per location.
    """
    located = located_user_matches(t, window).join(t.locations.select("location_id"), "location_id", "left_semi")
    tot = sum_matches(located, "location_id").withColumn(
        "click_amount", F.coalesce(F.col("click_amount"), F.lit(0)).cast("decimal(22,4)")
    )
    return tot.select(
        "location_id",
        F.col("clicks").cast("bigint").alias("total_clicks"),
        M.money("click_amount").alias("click_revenue"),
        M.share_pct(F.col("click_amount"), _whole_total("click_amount")).alias("share_pct"),
    )


def advertiser_share_of_spend(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each advertiser's impression spend and its share of all advertisers' spend."""
    tot = advertiser_totals(t, window).join(t.advertisers.select("advertiser_id"), "advertiser_id", "left_semi")
    tot = tot.withColumn("impression_cost", F.coalesce(F.col("impression_cost"), F.lit(0)).cast("decimal(22,4)"))
    return tot.select(
        "advertiser_id",
        M.money("impression_cost").alias("impression_spend"),
        M.share_pct(F.col("impression_cost"), _whole_total("impression_cost")).alias("share_pct"),
    )


def campaign_location_click_revenue(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Click matches and revenue per stored campaign id and known user location."""
    located = located_user_matches(t, window, keep=("campaign_id",)).join(
        t.locations.select("location_id"), "location_id", "left_semi"
    )
    tot = sum_matches(located, "campaign_id", "location_id")
    return tot.select(
        "campaign_id",
        "location_id",
        F.col("clicks").cast("bigint").alias("clicks"),
        M.money("click_amount", zero_fill=True).alias("click_revenue"),
    )


def hourly_device_ctr(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """CTR per normalized device type and UTC hour of day of the impression."""
    rows = pair_rows(t.impressions, t.clicks, window, keep=("device_type",), derive={"hour": F.hour("impression_time")})
    from adpulse.functions.device import in_domain, normalized_device

    rows = rows.withColumn("device_type", normalized_device("device_type")).filter(in_domain("device_type"))
    tot = sum_pairs(rows, "device_type", "hour")
    return tot.select(
        "device_type", F.col("hour").cast("int").alias("hour"), *_counts(),
        M.ctr_pct("clicks", "impressions").alias("ctr_pct"),
    )


def advertiser_campaign_rollup(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pairs, clicks and spend per known campaign, advertiser subtotal and grand total."""
    per_campaign = _known(t, sum_pairs(pair_rows(t.impressions, t.clicks, window), "campaign_id")).select(
        "advertiser_id", "campaign_id", "impressions", "clicks", "impression_cost"
    )
    # A row without impressions, so that a window without pairs still has its total.
    none = t.impressions.sparkSession.createDataFrame([(None, None, 0, 0, None)], per_campaign.schema)
    rolled = per_campaign.union(none).rollup("advertiser_id", "campaign_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impression_cost").alias("impression_cost"),
        F.grouping_id().alias("gid"),
    ).where("impressions > 0 OR gid = 3")
    level = F.when(F.col("gid") == 0, "campaign").when(F.col("gid") == 1, "advertiser").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "advertiser_id",
        "campaign_id",
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        M.money("impression_cost", zero_fill=True).alias("impression_spend"),
    )


def top_campaign_per_advertiser(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per advertiser, every known campaign whose click spend equals the advertiser's maximum."""
    per_campaign = _known(t, sum_pairs(pair_rows(t.impressions, t.clicks, window), "campaign_id"))
    spend = M.exact_money("click_amount")
    ranked = per_campaign.select("advertiser_id", "campaign_id", spend.alias("click_spend")).withColumn(
        "best", F.max("click_spend").over(Window.partitionBy("advertiser_id"))
    )
    return ranked.filter(F.col("click_spend") == F.col("best")).drop("best")


def _period_bucket(current: ReportWindow) -> callable:
    start = current.start_literal()
    return lambda ts: (ts >= start).cast("int")


def campaign_ctr_period_over_period(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each known campaign's CTR in the window against the equally long period before.

    Both periods are read in one pass over ``[prior start, end)``; a click
    pairs only with an impression of the same period.
    """
    prior = window.previous()
    span = ReportWindow(prior.start, window.end)
    rows = pair_rows(t.impressions, t.clicks, span, bucket=_period_bucket(window))
    tot = sum_pairs(rows, "campaign_id", "bucket").join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
    wide = tot.groupBy("campaign_id").agg(
        F.sum(F.when(F.col("bucket") == 1, F.col("impressions"))).alias("impressions"),
        F.sum(F.when(F.col("bucket") == 1, F.col("clicks"))).alias("clicks"),
        F.sum(F.when(F.col("bucket") == 0, F.col("impressions"))).alias("prior_impressions"),
        F.sum(F.when(F.col("bucket") == 0, F.col("clicks"))).alias("prior_clicks"),
    )
    cur = M.ctr_pct("clicks", "impressions")
    pri = M.ctr_pct("prior_clicks", "prior_impressions")
    return wide.select(
        "campaign_id",
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        cur.alias("ctr_pct"),
        F.coalesce(F.col("prior_impressions"), F.lit(0)).cast("bigint").alias("prior_impressions"),
        F.coalesce(F.col("prior_clicks"), F.lit(0)).cast("bigint").alias("prior_clicks"),
        pri.alias("prior_ctr_pct"),
        (cur - pri).cast("decimal(11,2)").alias("change_pts"),
    )


def campaign_rolling_7day_ctr(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each known campaign's CTR over the trailing seven days, for each day it served.

    The rolling sum runs over daily totals, at most one row per campaign and
    day, so a hot campaign adds days, not events, to its window partition.
    """
    rows = pair_rows(t.impressions, t.clicks, window, derive={"day": utc_date("impression_time")})
    daily = sum_pairs(rows, "campaign_id", "day").join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
    w = Window.partitionBy("campaign_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    rolled = daily.select(
        "campaign_id",
        "day",
        F.sum("impressions").over(w).alias("impressions_7d"),
        F.sum("clicks").over(w).alias("clicks_7d"),
    )
    return rolled.select(
        "campaign_id",
        "day",
        F.col("impressions_7d").cast("bigint").alias("impressions_7d"),
        F.col("clicks_7d").cast("bigint").alias("clicks_7d"),
        M.ctr_pct("clicks_7d", "impressions_7d").alias("ctr_7d_pct"),
    )


def campaign_window_rule_gap(t: AdTables, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per stored campaign id: windowed clicks under both window rules and their gap.

    ``strict_clicks`` needs click and impression in the window (reports 1-3, 6
    and 7); ``click_only_clicks`` windows only the click (reports 4 and 5).
    Both come from one join of the windowed clicks with impressions of any
    time.
    """
    clk = in_window(t.clicks, "click_time", window).select("impression_id", "click_id")
    imps = t.impressions.select(
        "impression_id", "campaign_id", F.coalesce(window.contains("impression_time"), F.lit(False)).alias("_in")
    )
    strict = F.count(F.when(F.col("_in") & F.col("click_id").isNotNull(), 1))
    return (
        clk.join(imps, "impression_id").groupBy("campaign_id")
        .agg(strict.alias("strict_clicks"), F.count(F.lit(1)).alias("click_only_clicks"))
        .withColumn("gap", F.col("click_only_clicks") - F.col("strict_clicks"))
    )


def _month_start(ts: Column) -> Column:
    return F.to_date(F.date_trunc("month", ts))


REPORT_MONTHS = tuple(datetime(2024, m, 1, tzinfo=timezone.utc) for m in (9, 10, 11))


def monthly_campaign_cost_efficiency(t: AdTables, months: Sequence[datetime] = REPORT_MONTHS) -> DataFrame:
    """The campaign cost-efficiency report for each of ``months``, given by their first UTC days.

    One pass over all months: a click pairs only with an impression of its
    own month. Each campaign row is repeated once per month by exploding the
    (short) month list, and idle campaign-months get zeros.
    """
    if not months:
        return t.campaigns.select(
            F.lit(None).cast("date").alias("month_start"), "campaign_id", *cost_columns()
        ).limit(0)
    last = months[-1]
    end = datetime(last.year + (last.month == 12), last.month % 12 + 1, 1, tzinfo=timezone.utc)
    span = ReportWindow(months[0], end)
    rows = pair_rows(t.impressions, t.clicks, span, bucket=_month_start)
    tot = sum_pairs(rows, "campaign_id", "bucket").withColumnRenamed("bucket", "month_start")
    month_list = F.array(*[F.lit(m.date()) for m in months])
    grid = t.campaigns.select("campaign_id", F.explode(month_list).alias("month_start"))
    return grid.join(tot, ["campaign_id", "month_start"], "left").select(
        "month_start", "campaign_id", *cost_columns()
    )
