-- Pairs, clicks and CTR per known campaign and normalized device type.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT p.campaign_id, COALESCE(LOWER(TRIM(device_type)), 'desktop') AS device_type, COUNT(p.impression_id) AS impressions, COUNT(p.click_id) AS clicks
  FROM p JOIN campaigns c ON c.campaign_id = p.campaign_id
  GROUP BY 1, 2
)
SELECT campaign_id, device_type, impressions, clicks, CAST(((2 * 10000 * CAST(clicks AS HUGEINT) + NULLIF(impressions, 0)) // (2 * NULLIF(impressions, 0))) * 0.01 AS DECIMAL(10,2)) AS ctr_pct
FROM g WHERE device_type IN ('mobile', 'desktop', 'tablet')
