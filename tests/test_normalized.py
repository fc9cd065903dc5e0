import os

from adpulse.sources.normalized import load_normalized_schema
from adpulse.sources.tables import load_tables
from tests.fixture_tables import INPUTS, fixture_tables


def _counts(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_a_rejected_parent_takes_its_children_along(spark, tmp_path):
    out = str(tmp_path / "out")
    # Made-up faults: campaign 10 names no advertiser, two rows are replays, one device is unknown.
    campaigns = INPUTS["campaigns"].replace("10,Alpha,1,", "10,Alpha,77,")
    imps = INPUTS["impressions"].replace("0.3000,tablet", "0.3000,tv").replace("1.0050,mobile", "1.0050, MOBILE") + "102,11,1,2024-10-30 23:59:59,1.0050,mobile\n"
    clicks = INPUTS["ad_clicks"] + "1004,105,2024-10-10 07:59:00,0.7500\n"
    t = fixture_tables(spark, campaigns=campaigns, impressions=imps, ad_clicks=clicks)
    for _ in range(2):
        counts = _counts(load_normalized_schema(t, out))
    assert counts == {
        "advertisers": (4, 0, 0, 4), "locations": (3, 0, 0, 3), "campaigns": (5, 0, 1, 4), "users": (4, 0, 0, 4),
        "impressions": (9, 1, 3, 5), "ad_clicks": (8, 1, 3, 4),
    }
    rejected = {r.impression_id: (r.reasons, r.device_type) for r in spark.read.parquet(f"{out}/rejected/impressions").collect()}
    assert rejected == {
        100: (["campaign_id names no loaded row"], "mobile"), 101: (["campaign_id names no loaded row"], "desktop"),
        107: (["campaign_id names no loaded row", "device_type outside its domain"], "tv"),
    }
    assert {r.click_id for r in spark.read.parquet(f"{out}/rejected/ad_clicks").collect()} == {1000, 1001, 1006}
    assert {r.device_type for r in spark.read.parquet(f"{out}/impressions").collect()} == {"mobile", "tablet", "desktop"}


def test_loaded_tables_load_again_unchanged(spark, data_dir, tmp_path):
    first = _counts(load_normalized_schema(load_tables(spark, os.path.join(data_dir, "odd")), str(tmp_path / "a")))
    again = _counts(load_normalized_schema(load_tables(spark, str(tmp_path / "a")), str(tmp_path / "b")))
    for name, (read, repeated, rejected, loaded) in first.items():
        assert read == repeated + rejected + loaded
        assert again[name] == (loaded, 0, 0, loaded)


def test_tables_without_devices_or_rows(spark, tmp_path):
    counts = _counts(load_normalized_schema(fixture_tables(spark, drop_device=True, users="user_id,location_id\n"), str(tmp_path / "a")))
    assert counts["users"] == (0, 0, 0, 0) and counts["impressions"] == (8, 0, 8, 0) and counts["ad_clicks"] == (7, 0, 7, 0)
