"""Reloaded days, stored checks and counts, bucketed events, pruned device folders and table paths."""

from datetime import date

import pytest

from adpulse import jobs
from adpulse.functions.window import ReportWindow
from adpulse.plans import layouts as L
from adpulse.plans import upsert as U
from adpulse.plans.breakdowns import advertiser_campaign_rollup
from adpulse.plans.reports import REPORTS
from adpulse.sources.ingest import KeyCheckError, ingest_dimensions, ingest_impressions
from adpulse.sources.tables import load_tables
from adpulse.streaming.jobs import read_stream
from tests.fixture_tables import EXPECTED, INPUTS, as_text, fixture_tables


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_rollup_of_an_empty_window_is_one_total(spark):
    got = advertiser_campaign_rollup(fixture_tables(spark), ReportWindow.of("2020-01-01", "2020-01-02")).collect()
    assert [(r.level, r.advertiser_id, r.campaign_id, r.impressions, r.clicks, str(r.impression_spend)) for r in got] == [("total", None, None, 0, 0, "0.00")]


def test_reloading_a_day_replaces_it_even_when_it_became_empty(spark, tmp_path):
    path, days = str(tmp_path / "totals"), [date(2024, 10, 1), date(2024, 10, 5)]
    t = fixture_tables(spark)
    U.merge_days(t, path, days)
    U.merge_days(t, path, days[:1])
    rows = {(r.campaign_id, r.day): (r.impressions, r.clicks, str(r.click_spend)) for r in U.read_totals(spark, path).collect()}
    assert rows == {(10, days[0]): (1, 2, "3.0000"), (10, days[1]): (1, 0, "0.0000")}
    U.merge_days(t.with_(impressions=t.impressions.where("impression_id <> 100")), path, days[:1])
    assert [r.day for r in U.read_totals(spark, path).collect()] == days[1:]
    U.merge_days(t, path)
    U.merge_days(t.with_(impressions=t.impressions.where("impression_id = 106")), path)
    assert [(r.campaign_id, r.day) for r in U.read_totals(spark, path).collect()] == [(14, date(2024, 10, 11))]


def written(t, folder):
    for name, df in t.by_name().items():
        df.write.parquet(f"{folder}/{name}")
    return str(folder)


def test_device_check_fails_and_keeps_rows(spark, tmp_path, caplog):
    odd = INPUTS["impressions"].replace("0.2500,desktop", "0.2500,Desktop")
    tables = written(fixture_tables(spark, impressions=odd), tmp_path / "t")
    out = str(tmp_path / "out")
    assert [tuple(r) for r in jobs.device_domain_violations(spark, tables, out).collect()] == [(101, "Desktop")]
    assert "1 impressions break" in caplog.text
    with pytest.raises(ValueError, match="1 impressions break"):
        jobs.device_domain_violations(spark, tables, out, strict=True)
    assert spark.read.parquet(f"{out}/device_domain_violations").count() == 1


def test_ingest_stores_counts_and_rejects_repeated_keys(spark, tmp_path):
    t = fixture_tables(spark, users=INPUTS["users"] + "4,3\n")
    ingest_impressions(t.impressions.union(t.impressions.limit(1)), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "impressions_counts")).first().asDict() == {"rows_read": 9, "replays_dropped": 1, "quarantined": 0, "kept": 8}
    with pytest.raises(KeyCheckError, match="users"):
        ingest_dimensions(spark, written(t, tmp_path / "t"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "users").exists() and (tmp_path / "out" / "locations").exists()


def test_reports_join_bucketed_events_without_moving_them(spark, tmp_path):
    t = fixture_tables(spark)
    for _ in range(2):
        stored = L.layout_events_by_impression(t, str(tmp_path / "events"), buckets=4)
    for name, report in REPORTS.items():
        assert as_text(report(stored, ReportWindow.of())) == EXPECTED[name], name
    assert sorted(tuple(r) for r in L.event_layout_summary(stored).collect()) == [("ad_clicks", 7, 6), ("impressions", 8, 8)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("q1_top_campaign_ctr", "q5_top_users_by_clicks"):
            assert "hashpartitioning(impression_id" not in plan_of(REPORTS[name](stored, ReportWindow.of()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_bucketed_events_are_found_by_later_sessions(spark, tmp_path):
    t, path = fixture_tables(spark), str(tmp_path / "events")
    # The second run has other buckets and fewer rows than the first.
    L.layout_events_by_impression(t, path, buckets=8)
    L.layout_events_by_impression(t.with_(clicks=t.clicks.where("click_id < 1006")), path, buckets=4)
    for name in ("impressions", "ad_clicks"):
        # A new session's catalog knows neither table.
        spark.sql(f"DROP TABLE {L._event_table(name, path)}")
    stored = L.read_event_layout(t, path)
    assert (stored.impressions.count(), stored.clicks.count()) == (8, 6)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = REPORTS["q1_top_campaign_ctr"](stored, ReportWindow.of())
        assert as_text(report) == EXPECTED["q1_top_campaign_ctr"]
        plan = plan_of(report)
        assert "hashpartitioning(impression_id" not in plan
        assert "PartitionFilters: [isnotnull(impression_date" in plan and "PartitionFilters: [isnotnull(click_date" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_device_filter_reads_only_its_folders(spark, tmp_path):
    odd = INPUTS["impressions"].replace("0.2500,desktop", "0.2500,").replace("0.1000,tablet", "0.1000, x ")
    t = fixture_tables(spark, impressions=odd)
    path = str(tmp_path / "impressions")
    L.layout_impressions_device_time(t.impressions, path)
    back = load_tables(spark, str(tmp_path)).impressions
    assert sorted(back.select(*t.impressions.columns).collect(), key=str) == sorted(t.impressions.collect(), key=str)
    mobile = back.where("device_type = 'mobile'")
    assert mobile.count() == 2
    assert "PartitionFilters: []" not in plan_of(mobile)


def test_tables_are_found_alike_by_uri_in_batches_and_streams(spark, tmp_path):
    t = fixture_tables(spark)
    t.impressions.coalesce(1).write.parquet(str(tmp_path / "w"))
    next((tmp_path / "w").glob("part-*")).rename(tmp_path / "impressions.parquet")
    t.clicks.write.parquet(str(tmp_path / "ad_clicks"))
    for location in (str(tmp_path), f"file://{tmp_path}"):
        for name, n in (("impressions", 8), ("ad_clicks", 7)):
            assert load_tables(spark, location).table(name).count() == n
            q = read_stream(spark, name, location).writeStream.format("memory").queryName("found").trigger(availableNow=True).start()
            q.awaitTermination()
            assert spark.table("found").count() == n
