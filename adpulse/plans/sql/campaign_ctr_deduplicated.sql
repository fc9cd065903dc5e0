-- Distinct impressions per campaign, how many were clicked in the window, and the CTR.
WITH d AS (
  SELECT DISTINCT impression_id, campaign_id FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), k AS (
  SELECT DISTINCT impression_id FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), g AS (
  SELECT d.campaign_id, COUNT(*) AS impressions, COUNT(k.impression_id) AS clicked FROM d LEFT JOIN k ON k.impression_id = d.impression_id
  GROUP BY d.campaign_id
)
SELECT campaign_id, impressions, clicked, CAST(((2 * 10000 * CAST(clicked AS HUGEINT) + NULLIF(impressions, 0)) // (2 * NULLIF(impressions, 0))) * 0.01 AS DECIMAL(10,2)) AS ctr_pct FROM g
