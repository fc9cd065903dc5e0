"""Runnable jobs: each takes a session and the folder holding the ad tables.

Every function reads the tables stored side by side under ``tables_dir``
(``<name>.parquet`` or ``<name>/``), runs one report or job and returns the
resulting DataFrame. Options such as ``window``, ``k`` or ``threshold_pct`` go
to the report. Jobs that write take ``out_dir``: a rerun into the same folder
replaces what it wrote before, and a stream resumes there. Without it they
write to a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans import advertiser_reports as AR
from adpulse.plans import any_window as W
from adpulse.plans import assists as AS
from adpulse.plans import audience as A
from adpulse.plans import breakdowns as B
from adpulse.plans import budget as G
from adpulse.plans import delivery as D
from adpulse.plans import invalid_traffic as V
from adpulse.plans import layouts as L
from adpulse.plans import placement as P
from adpulse.plans import quality as Q
from adpulse.plans import rate_intervals as RI
from adpulse.plans import reach_plan as RP
from adpulse.plans import reports as R
from adpulse.plans import retention as RT
from adpulse.plans import rolling as RO
from adpulse.plans import sql_functions as SF
from adpulse.plans import suite as S
from adpulse.plans import upsert as U
from adpulse.session import configure, job_dir
from adpulse.sinks.csv import sink_csv
from adpulse.sources import ingest as I
from adpulse.sources import normalized as N
from adpulse.streaming import jobs as ST
from adpulse.sources.tables import AdTables, load_tables, table_path

log = logging.getLogger(__name__)


def tables(spark: SparkSession, tables_dir: str) -> AdTables:
    return load_tables(configure(spark), tables_dir)


def top_campaign_ctr(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.top_campaign_ctr(tables(spark, tables_dir), **options)


def top_advertisers_by_spend(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.top_advertisers_by_spend(tables(spark, tables_dir), **options)


def campaign_cost_efficiency(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.campaign_cost_efficiency(tables(spark, tables_dir), **options)


def top_locations_by_click_revenue(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.top_locations_by_click_revenue(tables(spark, tables_dir), **options)


def top_users_by_clicks(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.top_users_by_clicks(tables(spark, tables_dir), **options)


def campaigns_near_budget_exhaustion(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.campaigns_near_budget_exhaustion(tables(spark, tables_dir), **options)


def device_ctr(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.device_ctr(tables(spark, tables_dir), **options)


def campaign_ctr(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.campaign_ctr(tables(spark, tables_dir), **options).drop("campaign_name")


def campaign_budget_usage(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.campaign_budget_usage(tables(spark, tables_dir), **options)


def user_click_totals(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return R.user_click_totals(tables(spark, tables_dir), **options)


def windowed_impressions(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.windowed_impressions(tables(spark, tables_dir), **options)


def impression_click_pairs(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.pairs(tables(spark, tables_dir), **options)


def click_attribution(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.attributed_clicks(tables(spark, tables_dir), **options)


def enriched_clicks(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.enriched_clicks(tables(spark, tables_dir), **options)


def campaign_ctr_by_device(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.campaign_ctr_by_device(tables(spark, tables_dir), **options)


def campaign_daily_performance(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.campaign_daily_performance(tables(spark, tables_dir), **options)


def advertiser_daily_spend(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.advertiser_daily_spend(tables(spark, tables_dir), **options)


def advertiser_cost_efficiency(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.advertiser_cost_efficiency(tables(spark, tables_dir), **options)


def device_cost_efficiency(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.device_cost_efficiency(tables(spark, tables_dir), **options)


def location_ctr(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.location_ctr(tables(spark, tables_dir), **options)


def location_revenue_share(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.location_revenue_share(tables(spark, tables_dir), **options)


def advertiser_share_of_spend(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.advertiser_share_of_spend(tables(spark, tables_dir), **options)


def campaign_location_click_revenue(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.campaign_location_click_revenue(tables(spark, tables_dir), **options)


def hourly_device_ctr(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.hourly_device_ctr(tables(spark, tables_dir), **options)


def advertiser_campaign_rollup(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.advertiser_campaign_rollup(tables(spark, tables_dir), **options)


def top_campaign_per_advertiser(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.top_campaign_per_advertiser(tables(spark, tables_dir), **options)


def campaign_ctr_period_over_period(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.campaign_ctr_period_over_period(tables(spark, tables_dir), **options)


def campaign_rolling_7day_ctr(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.campaign_rolling_7day_ctr(tables(spark, tables_dir), **options)


def campaign_window_rule_gap(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.campaign_window_rule_gap(tables(spark, tables_dir), **options)


def monthly_campaign_cost_efficiency(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return B.monthly_campaign_cost_efficiency(tables(spark, tables_dir), **options)


def orphan_clicks(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.orphan_clicks(tables(spark, tables_dir), **options)


def clicks_before_impression(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.clicks_before_impression(tables(spark, tables_dir), **options)


def repeat_click_impressions(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.repeat_click_impressions(tables(spark, tables_dir), **options)


def duplicate_event_rows(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.duplicate_event_rows(tables(spark, tables_dir), **options)


def inactive_campaigns(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.inactive_campaigns(tables(spark, tables_dir), **options)


def device_domain_violations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Keep impressions that break the device domain aside and return them.

    Any such row makes the job report failure: in the log, or with ``strict``
    as an error once the rows are stored.
    """
    aside = os.path.join(out_dir or job_dir(configure(spark), "quality"), "device_domain_violations")
    try:
        Q.enforce_device_domain(tables(spark, tables_dir).impressions, aside)
    except Q.DeviceDomainError as exc:
        if strict:
            raise
        log.error("check failed: %s", exc)
    return spark.read.parquet(aside).select("impression_id", "device_type")


def referential_integrity_counts(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.referential_integrity_counts(tables(spark, tables_dir), **options)


def table_profile(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.table_profile(tables(spark, tables_dir), **options)


def advertiser_name_variants(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.advertiser_name_variants(tables(spark, tables_dir), **options)


def add_device_type_default(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return Q.with_device_default(tables(spark, tables_dir), **options)


def campaign_reach(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.campaign_reach(tables(spark, tables_dir), **options)


def campaign_frequency_distribution(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.campaign_frequency_distribution(tables(spark, tables_dir), **options)


def approx_campaign_reach(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.approx_campaign_reach(tables(spark, tables_dir), **options)


def approx_daily_active_users(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.approx_daily_active_users(tables(spark, tables_dir), **options)


def approx_top_users_by_clicks(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.approx_top_users_by_clicks(tables(spark, tables_dir), **options)


def campaign_ctr_deduplicated(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.campaign_ctr_deduplicated(tables(spark, tables_dir), **options)


def user_ad_sessions(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return A.user_ad_sessions(tables(spark, tables_dir), **options)


def budget_pacing_daily(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.budget_pacing_daily(tables(spark, tables_dir), **options).drop("budget")


def campaign_cpa_by_day(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.campaign_cpa_by_day(tables(spark, tables_dir), **options)


def budget_threshold_crossing_day(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.budget_threshold_crossing_day(tables(spark, tables_dir), **options)


def campaign_spend_reconciliation(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.campaign_spend_reconciliation(tables(spark, tables_dir), **options)


def click_delay_stats(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.click_delay_stats(tables(spark, tables_dir), **options)


def approx_cpc_quantiles(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.approx_cpc_quantiles(tables(spark, tables_dir), **options)


def _layout(spark: SparkSession, tables_dir: str, out_dir: str | None, table: str, build) -> DataFrame:
    t = tables(spark, tables_dir)
    return build(t.table(table), out_dir or job_dir(spark, f"layouts/{table}"))


def layout_impressions_time_campaign(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "impressions", L.layout_impressions_time_campaign)


def layout_clicks_time_impression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "ad_clicks", L.layout_clicks_time_impression)


def layout_campaigns_advertiser(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "campaigns", L.layout_campaigns_advertiser)


def layout_users_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "users", L.layout_users_location)


def layout_locations_name(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "locations", L.layout_locations_name)


def layout_impressions_device_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "impressions", L.layout_impressions_device_time).drop("device_folder")


def layout_impressions_any_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _layout(spark, tables_dir, out_dir, "impressions", L.layout_impressions_any_filter)


def layout_impressions_campaign_user(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    name = "impressions_by_campaign_user"
    return L.layout_impressions_campaign_user(
        tables(spark, tables_dir).impressions, name, out_dir or job_dir(spark, f"layouts/{name}")
    )


def layout_events_by_impression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store both event tables in like buckets and return their row and id counts."""
    written = L.layout_events_by_impression(tables(spark, tables_dir), out_dir or job_dir(spark, "layouts/events"))
    return L.event_layout_summary(written)


def build_table_layouts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    summary, _ = L.build_table_layouts(tables(spark, tables_dir), out_dir or job_dir(spark, "layouts/all"))
    return summary


def export_report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    return S.export_report_suite(tables(spark, tables_dir), out_dir or job_dir(spark, "reports"), **options)


def write_report_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    return S.write_report_json(tables(spark, tables_dir), out_dir or job_dir(spark, "reports"), **options)


def write_report_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Write the campaign cost-efficiency report as CSV and return its rows."""
    report = R.campaign_cost_efficiency(tables(spark, tables_dir), **options).persist()
    sink_csv(report, os.path.join(out_dir or job_dir(spark, "reports"), "q3_campaign_cost_efficiency.csv"))
    return report


def run_report_script(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return S.run_report_script(tables(spark, tables_dir), **options)


def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or job_dir(configure(spark), f"streams/{name}")
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_campaign_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "campaign_totals", out_dir)
    imp = ST.read_stream(spark, "impressions", tables_dir)
    clk = ST.read_stream(spark, "ad_clicks", tables_dir)
    ST.start_campaign_totals(imp, clk, out, ck).awaitTermination()
    return ST.campaign_totals(spark, out)


def stream_hourly_campaign_impressions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "hourly_campaign_impressions", out_dir)
    ST.start_hourly_campaign_impressions(ST.read_stream(spark, "impressions", tables_dir), out, ck).awaitTermination()
    return ST.hourly_campaign_impressions(spark, out)


def stream_click_attribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "click_attribution", out_dir)
    imp = ST.read_stream(spark, "impressions", tables_dir)
    clk = ST.read_stream(spark, "ad_clicks", tables_dir)
    ST.start_click_attribution(clk, imp, out, ck).awaitTermination()
    return ST.attributed_clicks(spark, out)


def stream_budget_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    out, ck = _stream_dirs(spark, "budget_alerts", out_dir)
    imp = ST.read_stream(spark, "impressions", tables_dir)
    clk = ST.read_stream(spark, "ad_clicks", tables_dir)
    campaigns = tables(spark, tables_dir).campaigns
    ST.start_budget_alerts(imp, clk, campaigns, out, ck, **options).awaitTermination()
    return ST.budget_alerts(spark, out)


def stream_frequency_limit_breaches(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    out, ck = _stream_dirs(spark, "frequency_breaches", out_dir)
    ST.start_frequency_breaches(ST.read_stream(spark, "impressions", tables_dir), out, ck, **options).awaitTermination()
    return ST.frequency_breaches(spark, out)


def ingest_impressions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = spark.read.parquet(table_path(spark, tables_dir, "impressions"))
    return I.ingest_impressions(raw, out_dir or job_dir(configure(spark), "ingest")).clean


def ingest_ad_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = spark.read.parquet(table_path(spark, tables_dir, "ad_clicks"))
    return I.ingest_ad_clicks(raw, out_dir or job_dir(configure(spark), "ingest")).clean


def ingest_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return I.ingest_dimensions(configure(spark), tables_dir, out_dir or job_dir(spark, "ingest"))


def daily_campaign_totals_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None, days=None) -> DataFrame:
    """Merge ``days`` (dates), or all days of the data in one pass, into the totals table."""
    path = out_dir or job_dir(configure(spark), "daily_campaign_totals")
    U.merge_days(tables(spark, tables_dir), path, days)
    return U.read_totals(spark, path)


def click_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the click-probability model and score every distinct impression."""
    from adpulse.plans import model as ML

    t = tables(spark, tables_dir)
    return ML.score_impressions(ML.fit_click_model(t).model, t)


def served_location_revenue(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return P.served_location_revenue(tables(spark, tables_dir), **options)


def user_location_drift(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return P.user_location_drift(tables(spark, tables_dir), **options)


def campaign_audience_overlap(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return P.campaign_audience_overlap(tables(spark, tables_dir), **options)


def campaign_exposure_response(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return P.campaign_exposure_response(tables(spark, tables_dir), **options)


def campaign_budget_runout(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return G.campaign_budget_runout(tables(spark, tables_dir), **options)


def load_normalized_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables with their references enforced; returns the counts of each table."""
    return N.load_normalized_schema(tables(spark, tables_dir), out_dir or job_dir(spark, "normalized"))


def invalid_click_traffic(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return V.invalid_click_traffic(tables(spark, tables_dir), **options)


def campaign_totals_any_window(spark: SparkSession, tables_dir: str, out_dir: str | None = None, windows=None) -> DataFrame:
    """Campaign totals of ``windows`` (pairs of dates), by default the 7 and 30 days up to each day."""
    t = tables(spark, tables_dir)
    summary = W.store_pair_summary(t, out_dir or job_dir(spark, "pair_summary"))
    asked = W.trailing_windows(summary) if windows is None else W.windows_of(spark, windows)
    return W.campaign_totals(summary, t.campaigns, asked)


def rolling_campaign_reach(spark: SparkSession, tables_dir: str, out_dir: str | None = None, days=None) -> DataFrame:
    """Store the daily reach summaries of ``days`` (all by default); returns the reach of the last 7 and 30 days."""
    path = out_dir or job_dir(configure(spark), "daily_reach")
    return RO.rolling_campaign_reach(RO.store_daily_reach(tables(spark, tables_dir), path, days))


def rolling_top_users_by_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None, days=None, **options) -> DataFrame:
    """Store the daily top users of ``days`` (all by default); returns the top users of the last 7 days."""
    path = out_dir or job_dir(configure(spark), "daily_top_users")
    return RO.rolling_top_users(RO.store_daily_top_users(tables(spark, tables_dir), path, days), **options)


def campaign_ctr_intervals(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return RI.campaign_ctr_intervals(tables(spark, tables_dir), **options)


def monthly_report_sizes(spark: SparkSession, tables_dir: str, months=tuple(date(2024, m, 1) for m in (9, 10, 11))) -> DataFrame:
    """Register the reports as SQL functions and call each for every month."""
    return SF.monthly_report_sizes(SF.register_reports(tables(spark, tables_dir)), months)


def campaign_delivery_anomalies(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return D.campaign_delivery_anomalies(tables(spark, tables_dir), **options)


def campaign_assisted_clicks(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return AS.campaign_assisted_clicks(tables(spark, tables_dir), **options)


def incremental_reach_plan(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return RP.incremental_reach_plan(tables(spark, tables_dir), **options)


def forget_inactive_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Write users and impressions anew without inactive users; returns the counts of both tables."""
    return RT.forget_inactive_users(tables(spark, tables_dir), out_dir or job_dir(spark, "active_users"), **options)


def export_advertiser_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Write a report file for each advertiser; returns the totals of each file."""
    return AR.export_advertiser_reports(tables(spark, tables_dir), out_dir or job_dir(spark, "advertiser_reports"), **options)
