from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from adpulse.plans import rolling as R
from adpulse.sources.tables import load_tables
from tests.fixture_tables import fixture_tables


def _known_clicks(t):
    """User and click day of every click whose impression has a known user."""
    rows = t.clicks.join(t.impressions, "impression_id").join(t.users, "user_id", "left_semi")
    return [(r.user_id, r.day) for r in rows.select("user_id", F.to_date("click_time").alias("day")).collect()]


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, data_dir, tmp_path, source):
    t = load_tables(spark, f"{data_dir}/{source}")
    seen = defaultdict(set)
    for r in t.impressions.select("campaign_id", "user_id", F.to_date("impression_time").alias("day")).distinct().collect():
        seen[r.campaign_id, r.day].add(r.user_id)
    found = R.rolling_campaign_reach(R.store_daily_reach(t, str(tmp_path / "reach"))).collect()
    assert {(r.campaign_id, r.day) for r in found} == set(seen) and len(found) == len(seen)
    for r in found:
        for n, got in ((7, r.reach_7d), (30, r.reach_30d)):
            users = set().union(*(seen.get((r.campaign_id, r.day - timedelta(i)), ()) for i in range(n))) - {None}
            assert abs(got - len(users)) <= max(2, 0.05 * len(users))
            assert users or got == 0


@pytest.mark.parametrize("source, kept", [("sf0.01", 2000), ("odd", 2000), ("sf0.01", 20)])
def test_top_users_are_within_the_bound(spark, data_dir, tmp_path, source, kept):
    t = load_tables(spark, f"{data_dir}/{source}")
    by_day = defaultdict(Counter)
    for user, day in _known_clicks(t):
        by_day[day][user] += 1
    found = defaultdict(dict)
    for r in R.rolling_top_users(R.store_daily_top_users(t, str(tmp_path / "top"), users_per_day=kept)).collect():
        found[r.day][r.user_id] = r.est_clicks
    assert set(found) == set(by_day)
    for day, users in found.items():
        true = sum((by_day.get(day - timedelta(i), Counter()) for i in range(7)), Counter())
        slack = sum(true.values()) / kept
        assert len(users) == min(10, len(true))
        assert all(0 <= true[u] - n <= slack for u, n in users.items())
        tenth = sorted(true.values(), reverse=True)[len(users) - 1]
        assert all(u in users for u, n in true.items() if n > tenth + slack)


def test_loading_days_again_replaces_only_them(spark, tmp_path):
    t = fixture_tables(spark)
    first, second = date(2024, 10, 1), date(2024, 10, 5)
    for store, path in ((R.store_daily_reach, str(tmp_path / "reach")), (R.store_daily_top_users, str(tmp_path / "top"))):
        whole = sorted(map(str, store(t, path).collect()))
        assert sorted(map(str, (r for r in store(t, path, [second, first]).collect() if r[0] is not None))) == whole
    # The events of one day are gone: its rows go, those of other days stay.
    fewer = t.with_(impressions=t.impressions.where("impression_id <> 101"))
    days = {r.day for r in R.rolling_campaign_reach(R.store_daily_reach(fewer, str(tmp_path / "reach"), [second])).collect()}
    assert second not in days and first in days
    empty = t.with_(impressions=t.impressions.limit(0))
    assert R.rolling_campaign_reach(R.store_daily_reach(empty, str(tmp_path / "reach"))).count() == 0
