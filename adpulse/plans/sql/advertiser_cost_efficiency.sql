-- Spend, CPC and CPM of every advertiser over the window.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT a.advertiser_id, COUNT(p.impression_id) AS impressions, COUNT(p.click_id) AS clicks,
         COALESCE(SUM(p.impression_cost), 0) AS imp, COALESCE(SUM(p.cpc_amount), 0) AS clk
  FROM advertisers a LEFT JOIN campaigns c ON c.advertiser_id = a.advertiser_id
  LEFT JOIN p ON p.campaign_id = c.campaign_id
  GROUP BY a.advertiser_id
)
SELECT advertiser_id, impressions, clicks, CAST(ROUND(imp, 2) AS DECIMAL(22,2)) AS impression_spend, CAST(ROUND(clk, 2) AS DECIMAL(22,2)) AS click_spend,
       CAST(SIGN(clk) * ((2 * 1 * ABS(CAST(clk * 10000 AS HUGEINT)) + NULLIF(clicks, 0)) // (2 * NULLIF(clicks, 0))) * 0.0001 AS DECIMAL(22,4)) AS avg_cpc, CAST(SIGN(imp) * ((2 * 1000 * ABS(CAST(imp * 10000 AS HUGEINT)) + NULLIF(impressions, 0)) // (2 * NULLIF(impressions, 0))) * 0.0001 AS DECIMAL(22,4)) AS cpm FROM g
