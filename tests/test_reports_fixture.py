import pytest

from adpulse.functions.window import ReportWindow
from adpulse.plans import reports as R
from tests.fixture_tables import EXPECTED, as_text, fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.mark.parametrize("name", list(EXPECTED))
def test_report_matches_expected_rows_in_order(t, name):
    assert as_text(R.REPORTS[name](t)) == EXPECTED[name]


def test_k_limits_top_reports(t):
    assert R.top_campaign_ctr(t, k=2).count() == 2
    assert R.top_locations_by_click_revenue(t, k=2).count() == 2
    assert [r.user_id for r in R.top_users_by_clicks(t, k=2).collect()] == [1, 2]


def test_empty_window(t):
    w = ReportWindow.of("2024-10-05", "2024-10-05")
    for name in ("q1_top_campaign_ctr", "q2_top_advertisers_by_spend", "q4_top_locations_by_click_revenue",
                 "q5_top_users_by_clicks", "q7_device_ctr_optional"):
        assert R.REPORTS[name](t, w).count() == 0
    q3 = R.campaign_cost_efficiency(t, w).collect()
    assert len(q3) == 5 and all(r.impressions == 0 for r in q3)
    q6 = R.campaigns_near_budget_exhaustion(t, w).collect()
    assert len(q6) == 3 and all(r.realized_impression_spend == 0 for r in q6)


def test_device_report_fails_without_column_and_others_do_not(spark):
    t = fixture_tables(spark, drop_device=True)
    with pytest.raises(Exception):
        R.device_ctr(t).collect()
    assert as_text(R.campaign_cost_efficiency(t)) == EXPECTED["q3_campaign_cost_efficiency"]


def test_window_rejects_reversed_bounds():
    with pytest.raises(ValueError):
        ReportWindow.of("2024-10-31", "2024-10-01")
