"""Layouts keep every row and every report, and let window scans prune folders."""

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adpulse.functions.window import DEFAULT_WINDOW, in_window
from adpulse.plans import layouts as L
from adpulse.plans import reports as R
from adpulse.sources.tables import declared, load_tables
from tests.fixture_tables import as_text


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_keeps_rows_and_reports(spark, source, tmp_path):
    out = str(tmp_path / "layouts")
    summary, folder = L.build_table_layouts(source, out)
    written = load_tables(spark, folder)
    counts = {r.table_name: r.row_count for r in summary.collect()}
    for name, df in source.by_name().items():
        assert counts[name] == df.count()
        assert same_rows(declared(written.by_name()[name], name), df)
    for name, report in R.REPORTS.items():
        assert as_text(report(written)) == as_text(report(source)), name
    # a rerun replaces the tables instead of adding rows
    L.build_table_layouts(source, out)
    assert load_tables(spark, folder).impressions.count() == source.impressions.count()


def test_window_scan_prunes_day_folders(spark, source, tmp_path):
    table = L.layout_impressions_time_campaign(source.impressions, str(tmp_path / "imp"))
    plan = in_window(table, "impression_time", DEFAULT_WINDOW)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(impression_date" in plan
    assert table.select("impression_date").distinct().count() > 30


def test_device_layout_keeps_null_and_empty_apart(spark, source, tmp_path):
    table = L.layout_impressions_device_time(source.impressions, str(tmp_path / "dev"))
    assert same_rows(declared(table, "impressions"), source.impressions)
    empty = L.device_window_scan(table, "", "2024-09-01", "2024-12-01").count()
    assert empty == source.impressions.filter(F.col("device_type") == "").count()
    assert L.device_window_scan(table, None, "2024-09-01", "2024-12-01").count() == (
        source.impressions.filter(F.col("device_type").isNull()).count()
    )


def test_bucketed_layout_is_recorded(spark, source, tmp_path):
    table = L.layout_impressions_campaign_user(source.impressions, "imp_bucketed_test", str(tmp_path / "b"))
    assert same_rows(table, source.impressions)
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED imp_bucketed_test").collect()}
    assert desc.get("Num Buckets") == str(L.bucket_count(spark))
    grouped = table.groupBy("campaign_id").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_bucketed_layout_writes_one_file_per_bucket_piece(spark, source, tmp_path):
    path = str(tmp_path / "pieces")
    table = L.layout_impressions_campaign_user(source.impressions, "imp_pieces_test", path, buckets=8)
    assert same_rows(table, source.impressions)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    # Each bucket here is below the per-file row cap, so it is one piece and one file.
    assert 0 < len(files) <= 8


def share_read(path, **wanted):
    """Share of row groups whose statistics can't rule out every wanted value range."""
    read, groups = 0, 0
    for file in path.glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            columns = {meta.row_group(g).column(i).path_in_schema: meta.row_group(g).column(i).statistics for i in range(meta.num_columns)}
            groups += 1
            read += all(s.has_min_max and s.min <= high and s.max >= low for s, (low, high) in ((columns[c], r) for c, r in wanted.items()))
    return read / groups


def test_one_layout_serves_three_filters(spark, data_dir, tmp_path):
    t = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    path = tmp_path / "curve"
    for _ in range(2):
        table = L.layout_impressions_any_filter(t.impressions, str(path), files=256)
    assert same_rows(table, t.impressions)
    day = (datetime(2024, 10, 10, tzinfo=timezone.utc), datetime(2024, 10, 11, tzinfo=timezone.utc))
    hot = t.impressions.groupBy("campaign_id").count().orderBy(F.desc("count")).first().campaign_id
    rare = t.impressions.groupBy("campaign_id").count().orderBy("count", "campaign_id").first().campaign_id
    filters = {"impression_time": day, "campaign_id": (rare, rare), "device_type": ("tablet", "tablet")}
    shares = {c: share_read(path, **{c: r}) for c, r in filters.items()}
    assert shares["impression_time"] < 0.25 and shares["campaign_id"] < 0.25 and shares["device_type"] < 0.4, shares
    assert share_read(path, campaign_id=(hot, hot)) < 0.4
    assert share_read(path, **filters) < min(shares.values()) / 2


def test_one_layout_keeps_odd_and_missing_rows(spark, source, tmp_path):
    table = L.layout_impressions_any_filter(source.impressions, str(tmp_path / "odd"))
    assert same_rows(table, source.impressions) and table.count() == source.impressions.count()
    for name, report in R.REPORTS.items():
        assert as_text(report(source.with_(impressions=table))) == as_text(report(source)), name
    assert L.layout_impressions_any_filter(source.impressions.limit(0), str(tmp_path / "none")).count() == 0
