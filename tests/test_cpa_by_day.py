"""Daily cost per click and per thousand impressions, with the budget share, on the edge-case rows."""

from adpulse.plans.budget import campaign_cpa_by_day
from tests.fixture_tables import as_text, fixture_tables

# Campaign 99 has no campaign row and is left out; campaign 14 has a zero
# budget, so its share is NULL. An impression clicked twice is two pairs.
EXPECTED = """campaign_id,day,impressions,clicks,impression_spend,click_spend,avg_cpc,cpm,budget_share_pct
10,2024-10-01,2,2,1.00,3.00,1.5000,500.0000,4.00
10,2024-10-05,1,0,0.25,0.00,,250.0000,0.25
11,2024-10-30,1,0,1.01,0.00,,1005.0000,0.10
12,2024-10-10,1,1,0.10,0.75,0.7500,100.0000,0.09
14,2024-10-11,1,1,0.00,0.00,0.0000,0.0000,
"""


def test_campaign_cpa_by_day_on_edge_rows(spark):
    got = campaign_cpa_by_day(fixture_tables(spark)).orderBy("campaign_id", "day")
    assert as_text(got) == EXPECTED
