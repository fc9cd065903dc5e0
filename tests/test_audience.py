"""Approximate jobs within their error bounds; sessions and medians against brute force."""

import math
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from adpulse.operators.ranking import value_at_rank
from adpulse.plans import budget as G
from adpulse.sources.tables import load_tables
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "odd"))


def ts(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


IMPS = """impression_id,campaign_id,user_id,impression_time,impression_cost,device_type
1,10,1,2024-10-01 00:00:00,0.1000,mobile
2,10,1,2024-10-01 00:30:00,0.1000,mobile
3,10,1,2024-10-01 01:00:01,0.1000,mobile
3,10,1,2024-10-01 01:00:01,0.1000,mobile
4,10,1,2024-10-01 01:10:00,0.1000,mobile
5,10,2,2024-10-01 00:10:00,0.1000,mobile
6,10,,2024-10-01 00:10:00,0.1000,mobile
7,11,2,2024-10-01 00:40:01,0.1000,mobile
8,11,2,2024-10-01 00:40:01,0.1000,mobile
"""
CLICKS = """click_id,impression_id,click_time,cpc_amount
1,2,2024-10-01 00:30:05,0.5000
1,2,2024-10-01 00:30:05,0.5000
2,2,2024-10-01 00:31:00,0.5000
3,4,2024-10-01 01:00:00,0.5000
4,7,2024-11-05 00:00:00,0.5000
"""


def test_value_at_rank_matches_sorting(spark):
    import random

    rng = random.Random(3)
    rows = [(k, rng.choice([rng.randint(-50, 50), 7])) for k in range(5) for _ in range(rng.randint(1, 400))]
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "k int, v bigint")
    by_key = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    targets = spark.createDataFrame([(k, r) for k, vs in by_key.items() for r in (1, math.ceil(len(vs) / 2), len(vs))],
                                    "k int, rank bigint")
    got = {(r.k, r["rank"]): r.v for r in value_at_rank(df, "k", "v", targets, buckets=8).collect()}
    for k, vs in by_key.items():
        s = sorted(vs)
        for r in (1, math.ceil(len(vs) / 2), len(vs)):
            assert got[(k, r)] == s[r - 1]


def test_click_delay_median_is_the_lower_middle(spark):
    t = fixture_tables(spark, impressions=IMPS, ad_clicks=CLICKS)
    r = {x.campaign_id: x for x in G.click_delay_stats(t).collect()}
    # campaign 10: delays 5 s, 60 s (impression 2) and -600 s (impression 4)
    assert r[10].clicks == 3 and r[10].median_delay_s == 5.0 and r[10].negative_delays == 1
    assert r[10].min_delay_s == -600.0 and r[10].max_delay_s == 60.0
