from datetime import date

import pytest

from adpulse.functions.window import ReportWindow
from adpulse.plans.reports import REPORTS
from adpulse.plans.sql_functions import monthly_report_sizes, register_reports
from adpulse.sources.tables import load_tables
from tests.fixture_tables import EXPECTED, as_text, fixture_tables


def _sorted_text(df):
    head, *rows = as_text(df).splitlines()
    return [head, *sorted(rows)]


def test_functions_return_the_expected_rows(spark):
    register_reports(fixture_tables(spark))
    for name, text in EXPECTED.items():
        head, *rows = text.splitlines()
        assert _sorted_text(spark.sql(f"SELECT * FROM {name}()")) == [head, *sorted(rows)], name


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_functions_equal_the_reports(spark, data_dir, source):
    t = load_tables(spark, f"{data_dir}/{source}")
    register_reports(t)
    for name, report in REPORTS.items():
        got = spark.sql(f"SELECT * FROM {name}(TIMESTAMP'2024-10-03 05:00:00', DATE'2024-11-02')")
        assert _sorted_text(got) == _sorted_text(report(t, ReportWindow.of("2024-10-03 05:00:00", "2024-11-02"))), name


def test_rows_can_be_filtered_joined_and_limited(spark):
    t = fixture_tables(spark)
    register_reports(t)
    t.campaigns.createOrReplaceTempView("known")
    joined = spark.sql(
        "SELECT advertiser_id, sum(c.clicks) AS n FROM q1_top_campaign_ctr(k => 3) c JOIN known USING (campaign_id) GROUP BY 1 ORDER BY 1"
    )
    assert [tuple(r) for r in joined.collect()] == [(1, 2), (2, 1), (4, 1)]
    assert spark.sql("SELECT * FROM q6_campaigns_near_budget_exhaustion(threshold => 90)").count() == 1
    assert spark.sql("SELECT * FROM q5_top_users_by_clicks(k => 2) WHERE user_id = 2").count() == 1


def test_monthly_sizes_count_the_rows_of_each_call(spark):
    sizes = monthly_report_sizes(register_reports(fixture_tables(spark)), [date(2024, 9, 1), date(2024, 10, 1)])
    found = {(r.report_name, r.month_start.month): (r.row_count, r.clicks) for r in sizes.collect()}
    assert len(found) == 14
    assert found["q3_campaign_cost_efficiency", 9] == (5, 0) and found["q5_top_users_by_clicks", 9] == (0, 0)
    # Unlike the default window, October includes the click on its last day.
    assert found["q1_top_campaign_ctr", 10] == (4, 5) and found["q6_campaigns_near_budget_exhaustion", 10] == (3, None)
