"""Where ads were served, shared and worn-out audiences, and lasting budgets, on hand-worked rows."""

from adpulse.plans import placement as P
from adpulse.plans.budget import campaign_budget_runout
from tests.fixture_tables import fixture_tables

SERVED = [(100, 2), (100, 2), (101, 2), (102, 1), (104, 1), (105, None), (106, 3), (107, 9)]


def served_tables(spark):
    places = spark.createDataFrame(SERVED, "impression_id bigint, location_id bigint")
    return fixture_tables(spark).with_(impression_locations=places)


def text_rows(df):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in df.collect())


def test_revenue_belongs_to_the_serving_location(spark):
    got = text_rows(P.served_location_revenue(served_tables(spark)))
    assert got == [("1", "North", "1", "4.00"), ("2", "South", "2", "3.00"), ("3", "West", "1", "0.00")]


def test_only_users_served_elsewhere_drift(spark):
    got = P.user_location_drift(served_tables(spark)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 3, 2, 2)]


def test_overlap_of_two_campaigns_of_one_advertiser(spark):
    assert text_rows(P.campaign_audience_overlap(fixture_tables(spark))) == [("1", "10", "11", "2", "1", "1", "50.00")]


def test_exposures_are_counted_per_user(spark):
    again = """impression_id,campaign_id,user_id,impression_time,impression_cost,device_type
1,10,1,2024-10-02 00:00:00,,mobile
1,10,1,2024-10-02 00:00:00,,mobile
2,10,1,2024-10-01 00:00:00,,mobile
3,10,2,2024-10-03 00:00:00,,mobile
4,10,,2024-10-03 00:00:00,,mobile
5,10,2,2024-09-03 00:00:00,,mobile
"""
    clicks = """click_id,impression_id,click_time,cpc_amount
1,1,2024-10-02 00:00:01,
2,1,2024-10-02 00:00:02,
"""
    got = text_rows(P.campaign_exposure_response(fixture_tables(spark, impressions=again, ad_clicks=clicks)))
    assert got == [("10", "1", "2", "0", "0.00"), ("10", "2", "1", "1", "100.00")]


def test_days_that_budgets_last(spark):
    got = {r.campaign_id: (str(r.window_spend), str(r.days_left)) for r in campaign_budget_runout(fixture_tables(spark)).collect()}
    assert got[10] == ("4.2500", "70.59") and got[11] == ("1.0050", "5968.96") and got[12] == ("0.8500", "7057.06")
    assert got[13] == got[14] == ("0.0000", "0.00")
    unspent = fixture_tables(spark, campaigns="campaign_id,campaign_name,advertiser_id,budget,remaining_budget\n13,Idle,3,50.00,5.00\n10,Alpha,1,5.00,\n")
    assert {r.campaign_id: r.days_left for r in campaign_budget_runout(unspent).collect()} == {10: None, 13: None}
