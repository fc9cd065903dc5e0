-- Impression and click spend per advertiser of a known campaign and UTC day.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT c.advertiser_id, CAST(p.impression_time AT TIME ZONE 'UTC' AS DATE) AS day,
         COALESCE(SUM(p.impression_cost), 0) AS imp, COALESCE(SUM(p.cpc_amount), 0) AS clk
  FROM p JOIN campaigns c ON c.campaign_id = p.campaign_id GROUP BY 1, 2
)
SELECT advertiser_id, day, CAST(ROUND(imp, 2) AS DECIMAL(22,2)) AS impression_spend, CAST(ROUND(clk, 2) AS DECIMAL(22,2)) AS click_spend,
       CAST(ROUND(imp + clk, 2) AS DECIMAL(23,2)) AS total_spend FROM g
