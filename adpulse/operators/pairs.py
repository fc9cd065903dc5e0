"""Impression-click pairing and click attribution.

The reports count *pairs*: every impression row in the window joined to every
click row of that impression in the window, or alone when it has none, so an
impression with ``n`` windowed clicks forms ``max(n, 1)`` pairs and its cost
is counted once per pair. Reports four and five instead match windowed
clicks to impression rows of any time.

Both are plain equi-joins on ``impression_id`` followed by grouping:

* ``impression_id`` carries no hot key (a replayed impression has a handful
  of copies and a clicked one two or three clicks), so a shuffled join
  spreads evenly however skewed campaigns or users are;
* the windowed click side is small (clicks are about 2% of impressions, and
  a window is a slice of them), so the optimizer broadcasts it when its
  measured size is under the broadcast threshold and otherwise falls back
  to a sort-merge join, re-planned at run time by adaptive execution;
* every total is then a grouped sum with partial (map-side) aggregation, so
  a campaign holding a tenth of all rows is pre-summed in every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.window import ReportWindow, in_window
from adpulse.sources.tables import schema_of

PAIR_SUMS = ("impressions", "clicks", "impression_cost", "click_amount")


def windowed_click_stats(
    clicks: DataFrame, window: ReportWindow | None, bucket: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Per impression id: ``n_clicks`` and ``click_amount`` of its clicks in the window.

    Replayed click rows count each time; the amount is NULL when every amount
    is NULL. ``window=None`` keeps clicks of any time. With ``bucket``, clicks
    are also kept apart by ``bucket(click_time)`` in a ``bucket`` column.
    """
    rows = clicks if window is None else in_window(clicks, "click_time", window)
    keys = ["impression_id"]
    if bucket is not None:
        rows = rows.withColumn("bucket", bucket(F.col("click_time")))
        keys.append("bucket")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_clicks"), F.sum("cpc_amount").alias("click_amount")
    )


def pair_rows(
    impressions: DataFrame,
    clicks: DataFrame,
    window: ReportWindow,
    keep: tuple[str, ...] = (),
    derive: dict[str, Column] | None = None,
    bucket: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per pair, with columns ready to be summed.

    Columns: ``campaign_id``, the ``keep`` columns, the ``derive`` expressions
    (computed on the impression row), ``impressions`` (1), ``clicks`` (1 when
    the pair has a click), ``impression_cost`` and ``click_amount``. With
    ``bucket``, a click pairs only with an impression whose time falls in the
    same bucket, exposed as ``bucket``.
    """
    derive = dict(derive or {})
    extra = [c for c in keep if c not in ("campaign_id", "impression_id", "impression_cost")]
    keys = ["impression_id"]
    clk = in_window(clicks, "click_time", window).select("impression_id", "click_id", "cpc_amount", "click_time")
    if bucket is not None:
        derive["bucket"] = bucket(F.col("impression_time"))
        clk = clk.withColumn("bucket", bucket(F.col("click_time")))
        keys.append("bucket")
    imps = in_window(impressions, "impression_time", window).select(
        "impression_id", "campaign_id", "impression_cost", *extra, *[e.alias(n) for n, e in derive.items()]
    )
    return imps.join(clk.drop("click_time"), keys, "left").select(
        "campaign_id",
        *extra,
        *derive,
        F.lit(1).cast("bigint").alias("impressions"),
        F.col("click_id").isNotNull().cast("bigint").alias("clicks"),
        F.col("impression_cost"),
        F.col("cpc_amount").alias("click_amount"),
    )


def sum_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """Totals of pair rows per key: counts, and money sums that stay NULL when empty."""
    return rows.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("impression_cost").cast("decimal(22,4)").alias("impression_cost"),
        F.sum("click_amount").cast("decimal(22,4)").alias("click_amount"),
    )


def campaign_pair_totals(impressions: DataFrame, clicks: DataFrame, window: ReportWindow) -> DataFrame:
    """Per stored campaign id: pairs, pairs with a click and both money sums."""
    return sum_pairs(pair_rows(impressions, clicks, window), "campaign_id")


def click_matches(
    clicks: DataFrame, impressions: DataFrame, window: ReportWindow | None, keep: tuple[str, ...] = ("user_id",)
) -> DataFrame:
    """One row per windowed click row and impression row of its id (any time).

    Columns: the impression's ``keep`` columns, ``clicks`` (1) and
    ``click_amount``. Clicks matching no impression are dropped. The
    windowed click side is the small one; broadcast, it lets the impression
    scan stream through the join without a shuffle.
    """
    clk = clicks if window is None else in_window(clicks, "click_time", window)
    imps = impressions.select("impression_id", *keep)
    return clk.select("impression_id", "cpc_amount").join(imps, "impression_id").select(
        *keep, F.lit(1).cast("bigint").alias("clicks"), F.col("cpc_amount").alias("click_amount")
    )


def sum_matches(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("click_amount").cast("decimal(22,4)").alias("click_amount"),
    )


def impression_click_pairs(impressions: DataFrame, clicks: DataFrame, window: ReportWindow) -> DataFrame:
    """The pairs themselves, row by row: each windowed impression row with each of
    its windowed clicks, or alone with NULL click columns."""
    imps = in_window(impressions, "impression_time", window)
    clk = in_window(clicks, "click_time", window).select("impression_id", "click_id", "click_time", "cpc_amount")
    return imps.join(clk, "impression_id", "left").select(
        *schema_of("impressions").fieldNames(), "click_id", "click_time", "cpc_amount"
    )


def click_attribution(clicks: DataFrame, impressions: DataFrame, window: ReportWindow) -> DataFrame:
    """Each windowed click row with each impression row of its id, of any time."""
    clk = in_window(clicks, "click_time", window)
    imps = impressions.select("impression_id", "campaign_id", "user_id", "impression_time")
    return clk.join(imps, "impression_id").select(
        "click_id", "impression_id", "click_time", "cpc_amount", "campaign_id", "user_id", "impression_time"
    )
