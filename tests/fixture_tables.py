"""A hand-made edge-case data set for the reports, and its expected output.

Every row is invented for the tests. Each one exercises one rule: window
bounds, click fan-out, the two window rules, clicks before their impression,
idle and orphan rows, NULL money, zero denominators, rounding and ties.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from adpulse.sources.tables import AdTables, schema_of, tables_from_frames

INPUTS = {
    "advertisers": """advertiser_id,advertiser_name
1,Acme
2,Borealis
3,Cobalt
4,Dune
""",
    "campaigns": """campaign_id,campaign_name,advertiser_id,budget,remaining_budget
10,Alpha,1,100.00,10.00
11,Beta,1,1000.00,199.96
12,Alpha,2,1000.00,199.95
13,Idle,3,50.00,-5.00
14,Zero,4,0.00,0.00
""",
    "locations": """location_id,location_name
1,North
2,South
3,West
""",
    "users": """user_id,location_id
1,1
2,2
3,
4,3
""",
    "impressions": """impression_id,campaign_id,user_id,impression_time,impression_cost,device_type
100,10,1,2024-10-01 00:00:00,0.5000,mobile
101,10,2,2024-10-05 12:00:00,0.2500,desktop
102,11,1,2024-10-30 23:59:59,1.0050,mobile
103,11,2,2024-10-31 00:00:00,9.0000,tablet
104,12,2,2024-09-30 23:59:59,7.0000,desktop
105,12,3,2024-10-10 08:00:00,0.1000,tablet
106,14,4,2024-10-11 09:00:00,,desktop
107,99,1,2024-10-12 10:00:00,0.3000,tablet
""",
    "ad_clicks": """click_id,impression_id,click_time,cpc_amount
1000,100,2024-10-01 00:00:00,1.0000
1001,100,2024-10-02 00:00:00,2.0000
1002,102,2024-10-31 00:00:00,5.0000
1003,104,2024-10-01 00:00:05,4.0000
1004,105,2024-10-10 07:59:00,0.7500
1005,106,2024-10-11 09:01:00,
1006,999,2024-10-15 00:00:00,8.0000
""",
}

EXPECTED = {
    "q1_top_campaign_ctr": """campaign_id,campaign_name,impressions,clicks,ctr_pct
12,Alpha,1,1,100.00
14,Zero,1,1,100.00
10,Alpha,3,2,66.67
11,Beta,1,0,0.00
""",
    "q2_top_advertisers_by_spend": """advertiser_id,advertiser_name,total_impression_spend,impressions,clicks,ctr_pct
1,Acme,2.26,4,2,50.00
2,Borealis,0.10,1,1,100.00
4,Dune,,1,1,100.00
""",
    "q3_campaign_cost_efficiency": """campaign_id,campaign_name,impressions,clicks,impression_spend,click_spend,avg_cpc,cpm
10,Alpha,3,2,1.25,3.00,1.5000,416.6667
11,Beta,1,0,1.01,0.00,,1005.0000
12,Alpha,1,1,0.10,0.75,0.7500,100.0000
13,Idle,0,0,0.00,0.00,,
14,Zero,1,1,0.00,0.00,0.0000,0.0000
""",
    "q4_top_locations_by_click_revenue": """location_id,location_name,total_click_revenue,total_clicks
2,South,4.00,1
1,North,3.00,2
3,West,,1
""",
    "q5_top_users_by_clicks": """user_id,total_clicks,generated_click_revenue
1,2,3.00
2,1,4.00
3,1,0.75
4,1,
""",
    "q6_campaigns_near_budget_exhaustion": """campaign_id,campaign_name,budget,remaining_budget,spent_from_budget_column,budget_used_pct,realized_impression_spend,realized_click_spend
13,Idle,50.00,-5.00,55.00,110.00,0.00,0.00
10,Alpha,100.00,10.00,90.00,90.00,1.25,3.00
12,Alpha,1000.00,199.95,800.05,80.01,0.10,0.75
""",
    "q7_device_ctr_optional": """device_type,impressions,clicks,ctr_pct
mobile,3,2,66.67
desktop,2,1,50.00
tablet,2,1,50.00
""",
}


def _convert(value: str, dtype: str):
    if value == "":
        return None
    if dtype == "bigint":
        return int(value)
    if dtype.startswith("decimal"):
        return Decimal(value)
    if dtype == "timestamp":
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return value


def frame(spark: SparkSession, name: str, text: str | None = None, drop: tuple[str, ...] = ()):
    schema = schema_of(name)
    rows = list(csv.DictReader(io.StringIO(text or INPUTS[name])))
    fields = [f for f in schema.fields if f.name not in drop]
    data = [tuple(_convert(r[f.name], f.dataType.simpleString()) for f in fields) for r in rows]
    from pyspark.sql.types import StructType

    return spark.createDataFrame(data, StructType(fields))


def fixture_tables(spark: SparkSession, drop_device: bool = False, **overrides: str) -> AdTables:
    frames = {}
    for name in INPUTS:
        drop = ("device_type",) if (drop_device and name == "impressions") else ()
        frames[name] = frame(spark, name, overrides.get(name), drop)
    if drop_device:
        from adpulse.sources.tables import conform

        t = tables_from_frames({k: v for k, v in frames.items()})
        return t
    return tables_from_frames(frames)


def as_text(df) -> str:
    """Rows rendered like the expected CSV text (NULL as empty)."""
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(df.columns)
    for row in df.collect():
        w.writerow(["" if v is None else str(v) for v in row])
    return out.getvalue()
