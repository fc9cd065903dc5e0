"""Assisted clicks and the reach plan. All events here are made up for the tests."""

import os
from datetime import timedelta

import pytest

from adpulse import jobs
from adpulse.plans.assists import campaign_assisted_clicks
from adpulse.plans.reach_plan import incremental_reach_plan
from adpulse.plans.sql import reference_sql
from tests.fixture_tables import fixture_tables
from tests.sql_compare import duck, rows_of_duck, rows_of_spark, same_multiset

# Campaigns 10 and 11 belong to one advertiser, 12 to another.
SEEN = """impression_id,campaign_id,user_id,impression_time,impression_cost,device_type
1,10,1,2024-10-01 00:00:00,,mobile
2,11,1,2024-10-08 00:00:00,,mobile
3,12,1,2024-10-07 00:00:00,,mobile
4,10,2,2024-10-01 00:00:00,,mobile
5,11,2,2024-10-08 00:00:00,,mobile
6,10,3,2024-10-09 00:00:00,,mobile
7,11,3,2024-10-09 00:00:00,,mobile
8,10,,2024-10-09 00:00:00,,mobile
9,11,,2024-10-09 00:00:00,,mobile
10,10,4,2024-09-29 00:00:00,,mobile
11,10,4,2024-09-30 00:00:00,,mobile
12,11,4,2024-09-30 00:00:00,,mobile
12,11,4,2024-09-30 00:00:00,,mobile
"""
CLICKS = """click_id,impression_id,click_time,cpc_amount
1,2,2024-10-08 00:00:00,
2,5,2024-10-08 00:00:01,
3,7,2024-10-09 00:00:00,
4,9,2024-10-09 00:00:01,
5,12,2024-10-01 00:00:00,
5,12,2024-10-01 00:00:00,
"""


def test_a_campaign_assists_within_the_time_before_a_click(spark):
    # Assisted: click 1, just seven days later, and click 5, once. Not click 2 (a second
    # too late), click 3 (seen at the same instant) or click 4 (no user).
    t = fixture_tables(spark, impressions=SEEN, ad_clicks=CLICKS)
    assert {tuple(r) for r in campaign_assisted_clicks(t).collect()} == {(10, 0, 2), (11, 4, 0)}
    longer = campaign_assisted_clicks(t, lookback=timedelta(days=8))
    assert {tuple(r) for r in longer.collect()} == {(10, 0, 3), (11, 4, 0)}
    with pytest.raises(ValueError):
        campaign_assisted_clicks(t, lookback=timedelta(0))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_assisted_clicks_match_reference_sql(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    got = rows_of_spark(jobs.campaign_assisted_clicks(spark, tables_dir))
    assert got and same_multiset(got, rows_of_duck(duck(tables_dir), reference_sql("campaign_assisted_clicks")))


def _plan(pairs, k):
    """The plan chosen with plain sets."""
    users, reached, rows = {}, set(), []
    for campaign, user in pairs:
        users.setdefault(campaign, set()).add(user)
    while len(rows) < k:
        best = min(users, key=lambda c: (-len(users[c] - reached), c), default=None)
        if best is None or not users[best] - reached:
            break
        new = users[best] - reached
        reached |= new
        rows.append((len(rows) + 1, best, len(users[best]), len(new), len(reached)))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reach_plan_equals_a_choice_with_sets(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    pairs = duck(tables_dir).execute(
        "SELECT DISTINCT campaign_id, user_id FROM impressions JOIN campaigns USING (campaign_id) WHERE user_id IS NOT NULL "
        "AND impression_time >= TIMESTAMP '2024-10-01' AND impression_time < TIMESTAMP '2024-10-31'"
    ).fetchall()
    got = [tuple(r) for r in jobs.incremental_reach_plan(spark, tables_dir).collect()]
    assert got and got == _plan(pairs, 10)


def test_reach_plan_ends_when_no_user_is_missed(spark):
    t = fixture_tables(spark)
    # Users 1 and 2 saw campaign 10, user 3 saw 12 and user 4 saw 14; 11 adds nobody.
    assert [tuple(r) for r in incremental_reach_plan(t).collect()] == [(1, 10, 2, 2, 2), (2, 12, 1, 1, 3), (3, 14, 1, 1, 4)]
    assert incremental_reach_plan(t, k=1).count() == 1
    assert incremental_reach_plan(t.with_(impressions=t.impressions.limit(0))).collect() == []
