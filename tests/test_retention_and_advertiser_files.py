"""Forgetting inactive users, and a report file for each advertiser."""

import os

import pytest

from adpulse import jobs
from adpulse.plans.advertiser_reports import export_advertiser_reports
from adpulse.plans.reports import campaign_cost_efficiency, top_campaign_ctr
from adpulse.plans.retention import forget_inactive_users
from tests.fixture_tables import fixture_tables
from tests.sql_compare import duck


def test_forgotten_users_leave_both_tables(spark, tmp_path):
    t = fixture_tables(spark)
    out = str(tmp_path / "first")
    # Since the cutoff only users 1, 2 and 4 saw an ad.
    counts = {tuple(r) for r in forget_inactive_users(t, out, "2024-10-11").collect()}
    assert counts == {("users", 4, 1, 0, 3), ("impressions", 8, 0, 1, 8)}
    after = t.with_(users=spark.read.parquet(f"{out}/users"), impressions=spark.read.parquet(f"{out}/impressions"))
    assert {r.user_id for r in after.users.collect()} == {1, 2, 4}
    assert {r.impression_id for r in after.impressions.where("user_id IS NULL").collect()} == {105}
    for report in (top_campaign_ctr, campaign_cost_efficiency):
        assert report(after).collect() == report(t).collect()
    again = {tuple(r) for r in forget_inactive_users(after, str(tmp_path / "second"), "2024-10-11").collect()}
    assert again == {("users", 3, 0, 0, 3), ("impressions", 8, 0, 0, 8)}
    with pytest.raises(Exception, match="(?i)exists"):
        forget_inactive_users(t, out)


def test_counts_of_odd_tables(spark, data_dir):
    tables_dir = os.path.join(data_dir, "odd")
    got = {r.table_name: tuple(r)[1:] for r in jobs.forget_inactive_users(spark, tables_dir).collect()}
    con = duck(tables_dir)
    con.execute("CREATE TABLE active AS SELECT DISTINCT user_id FROM impressions WHERE impression_time >= TIMESTAMP '2024-10-01' AND user_id IS NOT NULL")
    users, kept, rows, blanked = con.execute(
        "SELECT (SELECT count(*) FROM users), (SELECT count(*) FROM users WHERE user_id IN (FROM active)), count(*), "
        "count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN (FROM active)) FROM impressions"
    ).fetchone()
    assert got == {"users": (users, users - kept, 0, kept), "impressions": (rows, 0, blanked, rows)}


def test_each_advertiser_gets_its_own_file(spark, tmp_path):
    t = fixture_tables(
        spark,
        advertisers="advertiser_id,advertiser_name\n1,Acme\n2,Acme\n5,\n",
        campaigns='campaign_id,campaign_name,advertiser_id,budget,remaining_budget\n11,Beta,1,1,1\n10,"Al""pha",1,1,1\n12,Alpha,2,1,1\n13,Lost,77,1,1\n',
    )
    header = b"campaign_id,campaign_name,impressions,clicks,impression_spend,click_spend,avg_cpc,cpm\r\n"
    for _ in range(2):  # a rerun replaces the files
        totals = {tuple(r) for r in export_advertiser_reports(t, str(tmp_path)).collect()}
        assert totals == {(1, 2, 4, 2), (2, 1, 1, 1), (5, 0, 0, 0)}
        found = {p.name: p.read_bytes() for p in tmp_path.iterdir() if p.suffix == ".csv"}
        assert found == {
            "1.csv": header + b'10,"Al""pha",3,2,1.25,3.00,1.5000,416.6667\r\n11,Beta,1,0,1.01,0.00,,1005.0000\r\n',
            "2.csv": header + b"12,Alpha,1,1,0.10,0.75,0.7500,100.0000\r\n",
            "5.csv": header,
        }
        assert not [p for p in tmp_path.iterdir() if p.is_dir()]
