"""A report file for each advertiser, with its own campaigns alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow
from adpulse.plans.reports import campaign_cost_efficiency
from adpulse.session import materialize
from adpulse.sinks.csv import sink_csv_by_key
from adpulse.sources.tables import AdTables


def export_advertiser_reports(t: AdTables, out_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write each advertiser's campaigns to ``<out_dir>/<advertiser_id>.csv``, by campaign_id.

    The rows are those of the campaign cost-efficiency report, idle campaigns
    included. An advertiser without campaigns gets a file with a header alone, and
    campaigns of unknown advertisers are in none. A rerun replaces each file; one of
    an advertiser that no longer exists stays. Returns the rows, impressions and
    clicks of each file.
    """
    owners = t.campaigns.select("campaign_id", "advertiser_id")
    advertisers = t.advertisers.select("advertiser_id")
    report = materialize(campaign_cost_efficiency(t, window).join(owners, "campaign_id").join(advertisers, "advertiser_id", "left_semi"))
    sink_csv_by_key(report, advertisers, "campaign_id", out_dir)
    totals = report.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    return advertisers.join(totals, "advertiser_id", "left").fillna(0)
