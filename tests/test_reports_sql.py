"""The reports against their reference SQL on the sf0.01 tables."""

import os

import pytest

from adpulse import jobs
from adpulse.plans.sql import reference_sql
from tests.sql_compare import duck, rows_of_duck, rows_of_spark, same_multiset

# (job, reference SQL, whether row order is fixed)
CASES = [
    (jobs.device_ctr, "device_ctr", True),
    (jobs.campaign_budget_usage, "campaign_budget_usage", False),
    (jobs.user_click_totals, "user_click_totals", False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, sql, ordered):
    got = rows_of_spark(job(spark, tables_dir))
    want = rows_of_duck(duck(tables_dir), reference_sql(sql))
    if ordered:
        assert got == want
    else:
        assert same_multiset(got, want)
