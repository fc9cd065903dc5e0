"""The seven reports as SQL table functions.

After :func:`register_reports`, any query of the session can filter, join and group the
rows of a report, with the window and limits as arguments::

    SELECT * FROM q1_top_campaign_ctr(DATE'2024-10-01', DATE'2024-11-01', k => 20)

Spark puts constant arguments into the function's body, so the window reaches the scan
of the events. Arguments must therefore be constants, not columns of another table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.device import DEVICE_TYPES, normalized_device
from adpulse.functions.window import DATE_COLUMNS, DEFAULT_WINDOW
from adpulse.plans.reports import REPORT_NAMES
from adpulse.sources.tables import AdTables

WINDOW_ARGUMENTS = (
    f"start TIMESTAMP DEFAULT TIMESTAMP'{DEFAULT_WINDOW.start_date} 00:00:00Z', "
    f"`end` TIMESTAMP DEFAULT TIMESTAMP'{DEFAULT_WINDOW.end_date} 00:00:00Z'"
)


def _ratio(part: str, whole: str, places: int) -> str:
    return f"CASE WHEN {whole} <> 0 THEN round({part} / CAST({whole} AS DECIMAL(18,0)), {places}) END"


CTR = _ratio("CAST(clicks AS DECIMAL(18,0)) * 100", "impressions", 2)


def _in_window(view: str, time: str, columns: list[str]) -> str:
    """Events inside the window; a layout's day folders outside it are skipped."""
    day = DATE_COLUMNS[time]
    folders = f" AND {day} BETWEEN to_date(start) AND to_date(`end`)" if day in columns else ""
    return f"(SELECT * FROM {view} WHERE {time} >= start AND {time} < `end`{folders})"


def report_functions(t: AdTables) -> dict[str, tuple[str, str, str]]:
    """Arguments, columns and body of each report's function."""
    shown = _in_window("report_impressions", "impression_time", t.impressions.columns)
    clicked = _in_window("report_clicks", "click_time", t.clicks.columns)

    def pairs(key: str) -> str:
        return f"""(SELECT {key}, count(*) AS impressions, count(click_id) AS clicks,
                sum(impression_cost) AS cost, sum(cpc_amount) AS amount
            FROM {shown} LEFT JOIN {clicked} USING (impression_id) GROUP BY {key})"""

    per_user = f"""(SELECT user_id, count(*) AS clicks, sum(cpc_amount) AS amount
            FROM {clicked} JOIN report_impressions USING (impression_id) GROUP BY user_id)"""

    def first(rows: str, order: str) -> str:
        return f"SELECT * EXCEPT (place) FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS place FROM ({rows})) WHERE place <= k"

    return {
        "q1_top_campaign_ctr": (
            f"{WINDOW_ARGUMENTS}, k INT DEFAULT 5",
            "campaign_id BIGINT, campaign_name STRING, impressions BIGINT, clicks BIGINT, ctr_pct DECIMAL(10,2)",
            first(
                f"SELECT campaign_id, campaign_name, impressions, clicks, {CTR} AS ctr_pct FROM {pairs('campaign_id')} JOIN report_campaigns USING (campaign_id)",
                "ctr_pct DESC, clicks DESC, impressions DESC, campaign_id",
            ),
        ),
        "q2_top_advertisers_by_spend": (
            WINDOW_ARGUMENTS,
            "advertiser_id BIGINT, advertiser_name STRING, total_impression_spend DECIMAL(22,2), impressions BIGINT, clicks BIGINT, ctr_pct DECIMAL(10,2)",
            f"""SELECT advertiser_id, advertiser_name, round(cost, 2), impressions, clicks, {CTR} FROM (
                SELECT advertiser_id, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost
                FROM {pairs('campaign_id')} JOIN report_campaigns USING (campaign_id) GROUP BY advertiser_id
            ) JOIN report_advertisers USING (advertiser_id)""",
        ),
        "q3_campaign_cost_efficiency": (
            WINDOW_ARGUMENTS,
            "campaign_id BIGINT, campaign_name STRING, impressions BIGINT, clicks BIGINT, impression_spend DECIMAL(22,2), "
            "click_spend DECIMAL(22,2), avg_cpc DECIMAL(22,4), cpm DECIMAL(22,4)",
            f"""SELECT campaign_id, campaign_name, coalesce(impressions, 0), coalesce(clicks, 0),
                round(coalesce(cost, 0), 2), round(coalesce(amount, 0), 2),
                {_ratio('coalesce(amount, 0)', 'clicks', 4)}, {_ratio('coalesce(cost, 0) * 1000', 'impressions', 4)}
            FROM report_campaigns LEFT JOIN {pairs('campaign_id')} USING (campaign_id)""",
        ),
        "q4_top_locations_by_click_revenue": (
            f"{WINDOW_ARGUMENTS}, k INT DEFAULT 10",
            "location_id BIGINT, location_name STRING, total_click_revenue DECIMAL(22,2), total_clicks BIGINT",
            first(
                f"""SELECT location_id, location_name, round(amount, 2) AS revenue, clicks FROM (
                    SELECT location_id, sum(clicks) AS clicks, sum(amount) AS amount
                    FROM {per_user} JOIN report_users USING (user_id) GROUP BY location_id
                ) JOIN report_locations USING (location_id)""",
                "revenue DESC NULLS LAST, clicks DESC, location_id",
            ),
        ),
        "q5_top_users_by_clicks": (
            f"{WINDOW_ARGUMENTS}, k INT DEFAULT 10",
            "user_id BIGINT, total_clicks BIGINT, generated_click_revenue DECIMAL(22,2)",
            first(
                f"SELECT user_id, clicks, round(amount, 2) AS revenue FROM {per_user} LEFT SEMI JOIN report_users USING (user_id)",
                "clicks DESC, revenue DESC NULLS LAST, user_id",
            ),
        ),
        "q6_campaigns_near_budget_exhaustion": (
            f"{WINDOW_ARGUMENTS}, threshold DECIMAL(20,4) DEFAULT 80",
            "campaign_id BIGINT, campaign_name STRING, budget DECIMAL(14,2), remaining_budget DECIMAL(14,2), "
            "spent_from_budget_column DECIMAL(15,2), budget_used_pct DECIMAL(20,2), "
            "realized_impression_spend DECIMAL(22,2), realized_click_spend DECIMAL(22,2)",
            f"""SELECT campaign_id, campaign_name, budget, remaining_budget, budget - remaining_budget, used,
                round(coalesce(cost, 0), 2), round(coalesce(amount, 0), 2)
            FROM (SELECT *, CASE WHEN budget <> 0 THEN round((budget - remaining_budget) * 100 / budget, 2) END AS used FROM report_campaigns)
            LEFT JOIN {pairs('campaign_id')} USING (campaign_id) WHERE used > threshold""",
        ),
        "q7_device_ctr_optional": (
            WINDOW_ARGUMENTS,
            "device_type STRING, impressions BIGINT, clicks BIGINT, ctr_pct DECIMAL(10,2)",
            f"SELECT device_type, impressions, clicks, {CTR} FROM {pairs('device_type')} WHERE device_type IN {DEVICE_TYPES}",
        ),
    }


def register_reports(t: AdTables) -> SparkSession:
    """Make the reports on these tables callable in the session's SQL; returns the session.

    The tables become views named ``report_...``. Registering other tables replaces them.
    """
    spark = t.impressions.sparkSession
    shown = t.impressions
    if "device_type" in shown.columns:
        shown = shown.withColumn("device_type", normalized_device("device_type"))
    views = {"impressions": shown, "clicks": t.clicks, "campaigns": t.campaigns, "advertisers": t.advertisers, "users": t.users, "locations": t.locations}
    for name, rows in views.items():
        rows.createOrReplaceTempView(f"report_{name}")
    for name, (arguments, columns, body) in report_functions(t).items():
        if name != "q7_device_ctr_optional" or "device_type" in shown.columns:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS TABLE({columns}) RETURN {body}")
    return spark


def monthly_report_sizes(spark: SparkSession, months: Sequence[date]) -> DataFrame:
    """Rows and clicks of every registered report for each calendar month, called by SQL."""
    clicks = {"q4_top_locations_by_click_revenue": "total_clicks", "q5_top_users_by_clicks": "total_clicks", "q6_campaigns_near_budget_exhaustion": None}

    def call(name: str, month: date) -> str:
        column = clicks.get(name, "clicks")
        total = f"coalesce(sum({column}), 0)" if column else "CAST(NULL AS BIGINT)"
        return (
            f"SELECT '{name}' AS report_name, DATE'{month}' AS month_start, count(*) AS row_count, {total} AS clicks "
            f"FROM {name}(DATE'{month}', add_months(DATE'{month}', 1))"
        )

    return spark.sql(" UNION ALL ".join(call(name, month) for name in REPORT_NAMES for month in months))
