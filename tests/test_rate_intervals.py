from collections import defaultdict

import numpy as np
import pytest
from adpulse.plans.rate_intervals import campaign_ctr_intervals
from adpulse.sources.tables import load_tables


def _plain_resampling(rows, draws, seed=5):
    """Rates of each campaign when whole users are drawn again, one resample at a time."""
    users = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in rows:
        cell = users[r.user_id if r.user_id is not None else ("alone", r.impression_id)][r.campaign_id]
        cell[0] += 1
        cell[1] += r._clicked or 0
    everyone = list(users.values())
    table = defaultdict(list)
    for i, campaigns in enumerate(everyone):
        for campaign, (n, clicked) in campaigns.items():
            table[campaign].append((i, n, clicked))
    rng = np.random.default_rng(seed)
    weights = np.stack([np.bincount(rng.integers(0, len(everyone), len(everyone)), minlength=len(everyone)) for _ in range(draws)])
    for campaign, cells in table.items():
        i, n, clicked = np.array(cells).T
        shown = weights[:, i] @ n
        yield campaign, (100 * (weights[:, i] @ clicked)[shown > 0] / shown[shown > 0])


def test_repeated_rows_change_nothing(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    twice = t.with_(impressions=t.impressions.union(t.impressions), clicks=t.clicks.union(t.clicks))
    assert sorted(campaign_ctr_intervals(t).collect()) == sorted(campaign_ctr_intervals(twice).collect())
