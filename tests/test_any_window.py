import random
from datetime import date, timedelta

import pytest

from adpulse.functions.window import ReportWindow
from adpulse.operators.pairs import campaign_pair_totals
from adpulse.plans import any_window as W
from adpulse.sources.tables import load_tables
from tests.fixture_tables import INPUTS, fixture_tables


def _by_window(df):
    return {(r.window_start, r.window_end, r.campaign_id): (r.impressions, r.clicks, r.impression_spend, r.click_spend) for r in df.collect()}


@pytest.mark.parametrize("source", ["sf0.01", "odd", "made up"])
def test_any_window_equals_the_report_on_events(spark, data_dir, tmp_path, source):
    # In the made-up rows one impression is stored twice and clicked on three days, once before it was shown.
    clicks = INPUTS["ad_clicks"] + "1007,101,2024-10-04 23:00:00,1.0\n1008,101,2024-10-06 01:00:00,2.0\n1009,101,2024-10-06 02:00:00,\n1010,101,2024-10-08 02:00:00,3.0\n"
    imps = INPUTS["impressions"] + "101,10,2,2024-10-05 12:00:00,0.2500,desktop\n"
    t = fixture_tables(spark, ad_clicks=clicks, impressions=imps) if source == "made up" else load_tables(spark, f"{data_dir}/{source}")
    for _ in range(2):
        summary = W.store_pair_summary(t, str(tmp_path / "summary"))
    draw, first = random.Random(source), date(2024, 9, 28)
    windows = {(first + timedelta(draw.randrange(20)), first + timedelta(20 + draw.randrange(20))) for _ in range(6)} | {(date(2024, 10, d), date(2024, 10, d + n)) for d, n in ((4, 1), (5, 1), (5, 2), (6, 1), (5, 4), (7, 0))}
    found = _by_window(W.campaign_totals(summary, t.campaigns, W.windows_of(spark, windows)))
    want = {}
    for start, end in windows:
        for r in campaign_pair_totals(t.impressions, t.clicks, ReportWindow.of(start, end)).join(t.campaigns, "campaign_id").collect():
            want[start, end, r.campaign_id] = (r.impressions, r.clicks, r.impression_cost or 0, r.click_amount or 0)
    assert found == want and len(found) > 10


def test_default_windows_end_with_each_day(spark, tmp_path):
    t = fixture_tables(spark)
    windows = {tuple(r) for r in W.trailing_windows(W.store_pair_summary(t, str(tmp_path / "s"))).collect()}
    assert (date(2024, 9, 25), date(2024, 10, 2)) in windows and (date(2024, 9, 2), date(2024, 10, 2)) in windows
    assert len(windows) == 2 * 8
