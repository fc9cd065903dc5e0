"""Clicks under the two window rules when the impression's campaign id is NULL."""

from adpulse.plans.breakdowns import campaign_window_rule_gap
from tests.fixture_tables import INPUTS, fixture_tables

# Made-up rows: two impressions without a campaign, one served in the window
# and one before it, each clicked inside the window.
EXTRA_IMPRESSIONS = """108,,1,2024-10-12 10:00:00,0.1000,mobile
109,,2,2024-09-20 10:00:00,0.1000,mobile
"""
EXTRA_CLICKS = """1007,108,2024-10-13 00:00:00,1.0000
1008,109,2024-10-02 00:00:00,1.0000
"""


def test_null_campaign_is_one_row(spark):
    base = {tuple(r) for r in campaign_window_rule_gap(fixture_tables(spark)).collect()}
    t = fixture_tables(
        spark,
        impressions=INPUTS["impressions"] + EXTRA_IMPRESSIONS,
        ad_clicks=INPUTS["ad_clicks"] + EXTRA_CLICKS,
    )
    rows = [tuple(r) for r in campaign_window_rule_gap(t).collect()]
    assert {r for r in rows if r[0] is not None} == base
    assert [r for r in rows if r[0] is None] == [(None, 1, 2, 1)]
