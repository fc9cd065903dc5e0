"""Streaming jobs: results after restarts equal a batch computation over all rows."""

import os
import shutil
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.streaming import jobs as ST
from tests.fixture_tables import fixture_tables


def land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


@pytest.fixture()
def landing(spark, tmp_path):
    """Fixture events landing in two drops, with a replayed impression and click."""
    t = fixture_tables(spark)
    root = str(tmp_path / "landing")
    imp, clk = t.impressions, t.clicks
    return t, root, imp, clk


def start_all(spark, root, out, ck, which):
    os.makedirs(os.path.join(root, "ad_clicks"), exist_ok=True)
    imp = spark.readStream.schema(ST.schema_of("impressions")).parquet(os.path.join(root, "impressions"))
    clk = spark.readStream.schema(ST.schema_of("ad_clicks")).parquet(os.path.join(root, "ad_clicks"))
    return which(imp, clk, out, ck)


def test_totals_and_attribution_survive_restart(spark, landing, tmp_path):
    t, root, imp, clk = landing
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    out2, ck2 = str(tmp_path / "out2"), str(tmp_path / "ck2")
    # first drop: clicks of impression 105 arrive before the impression itself
    land(imp.filter("impression_id != 105"), os.path.join(root, "impressions"), 1)
    land(clk, os.path.join(root, "ad_clicks"), 1)
    start_all(spark, root, out, ck, ST.start_campaign_totals).awaitTermination()
    start_all(spark, root, out2, ck2, lambda i, c, o, k: ST.start_click_attribution(c, i, o, k)).awaitTermination()
    # second drop: the late impression and a replay of impression 100 and click 1000
    land(imp.filter("impression_id in (100, 105)"), os.path.join(root, "impressions"), 2)
    land(clk.filter("click_id = 1000"), os.path.join(root, "ad_clicks"), 2)
    start_all(spark, root, out, ck, ST.start_campaign_totals).awaitTermination()
    start_all(spark, root, out2, ck2, lambda i, c, o, k: ST.start_click_attribution(c, i, o, k)).awaitTermination()
    # a restart with nothing new changes nothing
    start_all(spark, root, out, ck, ST.start_campaign_totals).awaitTermination()

    got = {r.campaign_id: tuple(r)[1:] for r in ST.campaign_totals(spark, out).collect()}
    assert got[10] == (2, 2, Decimal("0.7500"), Decimal("3.0000"))
    assert got[12] == (2, 2, Decimal("7.1000"), Decimal("4.7500"))
    assert got[14] == (1, 1, Decimal("0.0000"), Decimal("0.0000"))
    assert set(got) == {10, 11, 12, 14, 99}
    clicks = sorted(r.click_id for r in ST.attributed_clicks(spark, out2).collect())
    assert clicks == [1000, 1001, 1002, 1003, 1004, 1005]


def test_hourly_windows_and_budget_alerts(spark, landing, tmp_path):
    t, root, imp, clk = landing
    land(imp, os.path.join(root, "impressions"), 1)
    land(clk, os.path.join(root, "ad_clicks"), 1)
    out, ck = str(tmp_path / "h"), str(tmp_path / "hck")
    start_all(spark, root, out, ck, lambda i, c, o, k: ST.start_hourly_campaign_impressions(i, o, k)).awaitTermination()
    rows = {(r.campaign_id, r.window_start): (r.impressions, r.impression_spend)
            for r in ST.hourly_campaign_impressions(spark, out).collect()}
    assert rows[(10, datetime(2024, 10, 1, 0, 0))] == (1, Decimal("0.5000"))
    assert rows[(14, datetime(2024, 10, 11, 9, 0))] == (1, Decimal("0.0000"))
    assert len(rows) == 8

    out, ck = str(tmp_path / "a"), str(tmp_path / "ack")
    start_all(spark, root, out, ck,
              lambda i, c, o, k: ST.start_budget_alerts(i, c, t.campaigns, o, k, threshold_pct=1)).awaitTermination()
    alerts = {r.campaign_id: r.crossed_at for r in ST.budget_alerts(spark, out).collect()}
    # budget 100 -> limit 1.00: 0.50 at 10-01 00:00 (+1.00 click at the same instant) passes it
    assert alerts[10] == datetime(2024, 10, 1, 0, 0)
    # budget 1000 -> limit 10.00: 1.005 + 9.00 + 5.00 click passes it at 10-31 00:00
    assert alerts[11] == datetime(2024, 10, 31, 0, 0)
    assert 14 not in alerts and 13 not in alerts


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, landing, tmp_path):
    t, root, imp, clk = landing
    out, ck = str(tmp_path / "a"), str(tmp_path / "ack")
    start = lambda i, c, o, k: ST.start_budget_alerts(i, c, t.campaigns, o, k, threshold_pct=1)
    os.makedirs(os.path.join(root, "impressions"), exist_ok=True)
    land(clk, os.path.join(root, "ad_clicks"), 1)
    start_all(spark, root, out, ck, start).awaitTermination()
    assert ST.budget_alerts(spark, out).count() == 0
    late = "impression_time >= '2024-10-10'"
    land(imp.filter(late), os.path.join(root, "impressions"), 1)
    start_all(spark, root, out, ck, start).awaitTermination()
    land(imp.filter(f"NOT {late}"), os.path.join(root, "impressions"), 2)
    start_all(spark, root, out, ck, start).awaitTermination()
    alerts = [(r.campaign_id, r.crossed_at) for r in ST.budget_alerts(spark, out).orderBy("campaign_id").collect()]
    assert alerts == [(10, datetime(2024, 10, 1, 0, 0)), (11, datetime(2024, 10, 31, 0, 0)), (12, datetime(2024, 10, 1, 0, 0, 5))]


def test_alerts_need_no_earlier_events(spark, landing, tmp_path):
    t, root, imp, clk = landing
    out, ck = str(tmp_path / "a"), str(tmp_path / "ack")
    start = lambda i, c, o, k: ST.start_budget_alerts(i, c, t.campaigns, o, k, threshold_pct=1)
    land(clk.limit(0), os.path.join(root, "ad_clicks"), 1)
    # Campaign 11 spends 1.005 in the first drop and 9.00 in the last; its limit is 10.00.
    for drop, ids in enumerate(["102", "100", "103"]):
        land(imp.filter(f"impression_id = {ids}"), os.path.join(root, "impressions"), drop)
        start_all(spark, root, out, ck, start).awaitTermination()
        if drop == 1:
            assert ST.budget_alerts(spark, out).count() == 0
            shutil.move(os.path.join(out, "spend_events"), tmp_path / "aside")
    alerts = spark.read.schema(ST.ALERT_SCHEMA).parquet(os.path.join(out, "alerts"))
    assert [r.campaign_id for r in alerts.collect()] == [11]
    shutil.copytree(tmp_path / "aside", os.path.join(out, "spend_events"), dirs_exist_ok=True)
    assert [tuple(r)[:2] for r in ST.budget_alerts(spark, out).collect()] == [(11, datetime(2024, 10, 31, 0, 0))]


def test_frequency_breaches_are_corrected_by_late_rows(spark, landing, tmp_path):
    _, root, imp, _ = landing
    noon = datetime(2024, 10, 5, 12, tzinfo=timezone.utc)
    hours = {1: [0, 1, 2, 23, 24, 25], 2: [0, 8, 16, 24], 3: [0, 0, 0, 0], None: [0, 0, 0, 0]}
    rows = [(user, noon + timedelta(hours=h)) for user, times in hours.items() for h in times]
    shown = spark.createDataFrame([(i, 10, user, at, None, "mobile") for i, (user, at) in enumerate(rows)], imp.schema)
    out, ck = str(tmp_path / "f"), str(tmp_path / "fck")
    found = []
    # The first impressions of user 1 come last, with a row that had come before.
    for drop, ids in enumerate(["impression_id >= 3", "impression_id in (1, 2, 3)", "impression_id in (0, 3)"]):
        land(shown.filter(ids), os.path.join(root, "impressions"), drop)
        start_all(spark, root, out, ck, lambda i, c, o, k: ST.start_frequency_breaches(i, o, k)).awaitTermination()
        found.append({r.user_id: (r.first_breach_at, r.highest_count) for r in ST.frequency_breaches(spark, out).collect()})
    at = lambda h: datetime(2024, 10, 5, 12) + timedelta(hours=h)
    # Hour 0 is no longer within the 24 hours up to hour 24, so user 2 never has four.
    assert found == [{3: (at(0), 4)}, {1: (at(24), 4), 3: (at(0), 4)}, {1: (at(23), 4), 3: (at(0), 4)}]


def test_attribution_keeps_no_second_copy_of_all_event_ids(spark, landing, tmp_path):
    _, root, imp, clk = landing
    land(imp.union(imp), os.path.join(root, "impressions"), 1)
    land(clk.union(clk), os.path.join(root, "ad_clicks"), 1)
    out, ck = str(tmp_path / "c"), str(tmp_path / "cck")
    query = start_all(spark, root, out, ck, lambda i, c, o, k: ST.start_click_attribution(c, i, o, k))
    query.awaitTermination()
    found = [r.click_id for r in ST.attributed_clicks(spark, out).collect()]
    assert len(found) == len(set(found)) > 0
    assert sum(s["numRowsUpdated"] for s in query.lastProgress["stateOperators"] if s["operatorName"].startswith("dedupe")) == len(found)


def test_state_is_written_without_counting_its_rows(spark, landing, tmp_path):
    _, root, imp, clk = landing
    land(imp, os.path.join(root, "impressions"), 1)
    land(clk, os.path.join(root, "ad_clicks"), 1)
    query = start_all(spark, root, str(tmp_path / "out"), str(tmp_path / "ck"), ST.start_campaign_totals)
    query.awaitTermination()
    states = query.recentProgress[0]["stateOperators"]
    assert len(states) == 2 and all(x["numRowsUpdated"] and not x["numRowsTotal"] for x in states)


def test_each_impression_is_in_state_once(spark, landing, tmp_path):
    t, root, imp, clk = landing
    land(imp.union(imp), os.path.join(root, "impressions"), 1)
    land(clk, os.path.join(root, "ad_clicks"), 1)
    query = start_all(spark, root, str(tmp_path / "a"), str(tmp_path / "ack"), lambda i, c, o, k: ST.start_budget_alerts(i, c, t.campaigns, o, k))
    query.awaitTermination()
    written = sum(state["numRowsUpdated"] for progress in query.recentProgress for state in progress["stateOperators"])
    ids = imp.select("impression_id").union(clk.select("impression_id")).distinct().count()
    assert 0 < written <= ids + clk.select("click_id").distinct().count()


def test_clicks_before_and_after_their_impression_count_once(spark, landing, tmp_path):
    _, root, imp, clk = landing
    out, ck = str(tmp_path / "c"), str(tmp_path / "cck")
    drops = [("impression_id = 0", "click_id = 1000"), ("impression_id = 100", "click_id = 0"), ("impression_id = 100", "click_id in (1000, 1001)")]
    for drop, (shown, clicked) in enumerate(drops):
        land(imp.filter(shown), os.path.join(root, "impressions"), drop)
        land(clk.filter(clicked), os.path.join(root, "ad_clicks"), drop)
        start_all(spark, root, out, ck, ST.start_campaign_totals).awaitTermination()
    of_shown = clk.filter("click_id in (1000, 1001) AND impression_id = 100").select("click_id").distinct().count()
    assert [(r.impressions, r.clicks) for r in ST.campaign_totals(spark, out).collect()] == [(1, of_shown)]
