"""Location and month reports agree with the core reports over the same events."""

import os
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from adpulse import ReportWindow, load_tables
from adpulse.plans import breakdowns, reports


def test_click_revenue_by_location_adds_up(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    top = reports.top_locations_by_click_revenue(t, k=100_000)
    expected = {r.location_id: r.total_click_revenue for r in top.collect()}
    shares = breakdowns.location_revenue_share(t).collect()
    assert {r[0] for r in shares} == set(expected) and len(shares) == len(expected)
    by_campaign = breakdowns.campaign_location_click_revenue(t)
    revenue = [c for c, kind in by_campaign.dtypes if kind.startswith("decimal")][0]
    found = by_campaign.groupBy("location_id").agg(F.sum(revenue).alias("revenue"), F.count("*").alias("n")).collect()
    assert {r.location_id for r in found} == set(expected)
    for r in found:  # every row is rounded to cents
        assert abs((r.revenue or 0) - (expected[r.location_id] or 0)) <= Decimal("0.005") * (r.n + 1)


def test_a_month_equals_its_own_cost_report(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    monthly = breakdowns.monthly_campaign_cost_efficiency(t).where("month_start = '2024-10-01'")
    october = reports.campaign_cost_efficiency(t, ReportWindow(*(datetime(2024, m, 1, tzinfo=timezone.utc) for m in (10, 11))))
    common = [c for c in october.columns if c in monthly.columns]
    assert len(common) >= 5
    rows = [sorted(map(str, df.select(common).collect())) for df in (monthly, october)]
    assert rows[0] == rows[1]
