-- Cost per click and per thousand impressions per known campaign and UTC day,
-- and the day's spend as a share of budget; ratios rounded half up in exact
-- integer arithmetic.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT p.campaign_id, CAST(p.impression_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(p.impression_id) AS impressions,
         COUNT(p.click_id) AS clicks, COALESCE(SUM(p.impression_cost), 0) AS imp, COALESCE(SUM(p.cpc_amount), 0) AS clk
  FROM p GROUP BY 1, 2
), d AS (
  SELECT g.*, c.budget, imp + clk AS spend FROM g JOIN campaigns c ON c.campaign_id = g.campaign_id
)
SELECT campaign_id, day, impressions, clicks,
       CAST(ROUND(imp, 2) AS DECIMAL(22,2)) AS impression_spend,
       CAST(ROUND(clk, 2) AS DECIMAL(22,2)) AS click_spend,
       CAST(((2 * CAST(clk * 10000 AS HUGEINT) + NULLIF(clicks, 0)) // (2 * NULLIF(clicks, 0))) * 0.0001 AS DECIMAL(22,4)) AS avg_cpc,
       CAST(((2 * 1000 * CAST(imp * 10000 AS HUGEINT) + NULLIF(impressions, 0)) // (2 * NULLIF(impressions, 0))) * 0.0001 AS DECIMAL(22,4)) AS cpm,
       CAST(SIGN(spend) * ((2 * 10000 * ABS(CAST(spend * 10000 AS HUGEINT)) + NULLIF(CAST(budget * 10000 AS HUGEINT), 0))
            // (2 * NULLIF(CAST(budget * 10000 AS HUGEINT), 0))) * 0.01 AS DECIMAL(20,2)) AS budget_share_pct
FROM d
