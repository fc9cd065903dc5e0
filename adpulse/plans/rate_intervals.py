"""How certain each campaign's click-through rate is.

Impressions of one user are alike, so the interval comes from drawing users again,
not impressions: as many as there are, with replacement, each with all impressions.
For one campaign only the number of users matters who have equally many impressions
and clicked ones. Those numbers are small, so thousands of resamples need no second
look at the events.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import metrics as M
from adpulse.functions.window import DEFAULT_WINDOW, ReportWindow, in_window
from adpulse.plans.audience import clicked_impressions
from adpulse.sources.tables import AdTables


def resampled_rates(cells: pd.DataFrame, all_users: int, resamples: int, seed: int) -> np.ndarray:
    """Click-through rates (%) of one campaign in random draws of users.

    ``cells`` has the number of ``users`` with the same ``impressions`` and ``clicked``.
    Splitting the users drawn cell by cell gives the exact joint distribution. Draws
    without an impression of the campaign are left out.
    """
    rng = np.random.default_rng(seed)
    left = int(cells["users"].sum())
    drawn = rng.binomial(max(all_users, left), left / max(all_users, left), resamples)
    impressions, clicked = np.zeros(resamples), np.zeros(resamples)
    for cell in cells.sort_values(["impressions", "clicked"]).itertuples():
        here = rng.binomial(drawn, cell.users / left)
        impressions += here * cell.impressions
        clicked += here * cell.clicked
        drawn, left = drawn - here, left - cell.users
    shown = impressions > 0
    return 100 * clicked[shown] / impressions[shown]


def campaign_ctr_intervals(t: AdTables, window: ReportWindow = DEFAULT_WINDOW, resamples: int = 2000) -> DataFrame:
    """Distinct impressions, clicked ones, their rate and its 95% interval per stored campaign id.

    An impression without a user is a user of its own. Campaigns without any click get
    0 to 0: drawing again can't tell how rare a click is that never happened.
    """
    alone = F.when(F.col("user_id").isNull(), F.col("impression_id"))
    cells = (
        clicked_impressions(t, window)
        .groupBy("campaign_id", "user_id", alone.alias("alone"))
        .agg(F.count(F.lit(1)).alias("impressions"), F.count("_clicked").alias("clicked"))
        .groupBy("campaign_id", "impressions", "clicked")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    everyone = in_window(t.impressions, "impression_time", window).agg(F.approx_count_distinct(F.xxhash64("user_id", alone), 0.01))

    def interval(key: tuple[Any, ...], cells: pd.DataFrame) -> pd.DataFrame:
        rates = resampled_rates(cells, int(cells["all_users"].iloc[0]), resamples, abs(int(key[0])))
        low, high = np.quantile(rates, [0.025, 0.975], method="inverted_cdf")
        shown, clicked = ((cells[c] * cells["users"]).sum() for c in ("impressions", "clicked"))
        return pd.DataFrame([(key[0], shown, clicked, low, high)])

    found = cells.withColumn("all_users", everyone.scalar()).groupBy("campaign_id").applyInPandas(
        interval, "campaign_id bigint, impressions bigint, clicked bigint, ctr_low_pct double, ctr_high_pct double"
    )
    return found.select(
        "campaign_id", "impressions", "clicked", M.ctr_pct("clicked", "impressions").alias("ctr_pct"), "ctr_low_pct", "ctr_high_pct"
    )
