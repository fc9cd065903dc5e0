"""All users, impressions and clicks here are made up for the tests."""

from datetime import datetime, timedelta, timezone

import numpy as np

from adpulse.plans.invalid_traffic import REASONS, invalid_click_traffic, judged_clicks
from tests.fixture_tables import fixture_tables

START = datetime(2024, 10, 2, tzinfo=timezone.utc)


def _events(spark):
    """2,000 people with few impressions, one who sees many, a robot and a user who clicks in bursts."""
    draw = np.random.Generator(np.random.PCG64(8))
    imps, clicks = [], []

    def show(user, at, rate, delay=20.0):
        k = len(imps)
        imps.append((k, 10 + k % 2, user, START + timedelta(seconds=at), None, "mobile"))
        if draw.random() < rate:
            clicks.append((k, k, START + timedelta(seconds=at + delay), 1))

    for user in range(1000, 3000):
        for at in draw.integers(0, 2_000_000, size=10):
            show(user, int(at), 0.03)
    for at in range(0, 2_000_000, 1000):
        show(1, at, 0.03)
        show(2, at, 0.4)
    for at in range(0, 240, 20):
        show(3, 500_000 + at, 1)
    show(4, 0, 1, delay=-5)
    k = imps[-1][0]
    show(4, 50, 1)
    clicks += [(90_000, k + 1, clicks[-1][2] + timedelta(seconds=2), 1), clicks[-1]]
    show(99_999, 70, 1)
    t = fixture_tables(spark)
    users = spark.createDataFrame([(u, None) for u in (1, 2, 3, 4, *range(1000, 3000))], "user_id long, location_id long")
    return t.with_(
        users=users,
        impressions=spark.createDataFrame(imps, t.impressions.schema),
        clicks=spark.createDataFrame(clicks, "click_id long, impression_id long, click_time timestamp, cpc_amount int").selectExpr("click_id", "impression_id", "click_time", "cast(cpc_amount as decimal(12,4)) cpc_amount"),
    )


def test_robots_are_found_and_people_who_see_much_stay(spark):
    t = _events(spark)
    by_user = {}
    for r in judged_clicks(t).collect():
        by_user.setdefault(r.user_id, []).append({reason for reason in REASONS if r[reason]})
    assert all("rate" in found for found in by_user[2]) and len(by_user[2]) > 500
    assert by_user[1] == [set()] * len(by_user[1]) and len(by_user[1]) > 30
    assert len(by_user[3]) == 12 and all("burst" in found for found in by_user[3])
    assert sorted(map(sorted, by_user[4])) == [[], ["early"], ["repeated"]]
    assert by_user[99_999] == [{"unknown_user"}]
    doubted = [found for user, rows in by_user.items() if 1000 <= user < 3000 for found in rows if found]
    assert not doubted

    totals = {r.campaign_id: r for r in invalid_click_traffic(t).collect()}
    assert set(totals) == {10, 11}
    assert sum(r.clicks for r in totals.values()) == sum(map(len, by_user.values()))
    assert sum(r.valid_clicks for r in totals.values()) == sum(not found for rows in by_user.values() for found in rows)
    assert all(r.valid_click_spend == r.valid_clicks and r.click_spend == r.clicks for r in totals.values())


def test_no_events(spark):
    t = fixture_tables(spark)
    assert invalid_click_traffic(t.with_(clicks=t.clicks.limit(0))).collect() == []
    assert invalid_click_traffic(t.with_(impressions=t.impressions.limit(0))).collect() == []
