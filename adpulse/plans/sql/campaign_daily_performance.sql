-- Pairs, clicks, spend and CTR per stored campaign id and UTC day.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT campaign_id, CAST(impression_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(impression_id) AS impressions, COUNT(click_id) AS clicks,
         COALESCE(SUM(impression_cost), 0) AS imp, COALESCE(SUM(cpc_amount), 0) AS clk
  FROM p GROUP BY 1, 2
)
SELECT campaign_id, day, impressions, clicks, CAST(ROUND(imp, 2) AS DECIMAL(22,2)) AS impression_spend, CAST(ROUND(clk, 2) AS DECIMAL(22,2)) AS click_spend,
       CAST(((2 * 10000 * CAST(clicks AS HUGEINT) + NULLIF(impressions, 0)) // (2 * NULLIF(impressions, 0))) * 0.01 AS DECIMAL(10,2)) AS ctr_pct FROM g
