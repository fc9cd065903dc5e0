from adpulse.plans import quality, upsert
from adpulse.sources.tables import AdTables
from tests.fixture_tables import fixture_tables


def test_shuffles_of_daily_totals_start_in_many_parts(spark):
    assert ", 400)" in upsert.daily_totals(fixture_tables(spark))._jdf.queryExecution().executedPlan().toString()


def test_shuffles_of_the_table_profile_start_in_many_parts(spark):
    assert ", 400)" in quality.table_profile(fixture_tables(spark))._jdf.queryExecution().executedPlan().toString()


def test_table_profile_counts_cells_not_copies_of_whole_rows(spark):
    t = fixture_tables(spark)
    assert "Expand" not in quality.table_profile(t)._jdf.queryExecution().executedPlan().toString()


def test_table_profile_has_the_columns_of_empty_tables(spark):
    t = fixture_tables(spark)
    empty = AdTables(t.advertisers, t.campaigns, t.locations, t.users, t.impressions, t.clicks.limit(0))
    found = {r.column_name: r[2:] for r in quality.table_profile(empty).where("table_name = 'ad_clicks'").collect()}
    assert found == dict.fromkeys(["click_id", "impression_id", "click_time", "cpc_amount"], (0, 0, 0))
