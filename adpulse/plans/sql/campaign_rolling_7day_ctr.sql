-- Trailing seven-day CTR of each known campaign on each day it served.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), d AS (
  SELECT p.campaign_id, CAST(p.impression_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(p.impression_id) AS n, COUNT(p.click_id) AS c
  FROM p JOIN campaigns k ON k.campaign_id = p.campaign_id GROUP BY 1, 2
), r AS (
  SELECT a.campaign_id, a.day, SUM(b.n) AS impressions_7d, SUM(b.c) AS clicks_7d
  FROM d a JOIN d b ON b.campaign_id = a.campaign_id AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY a.campaign_id, a.day
)
SELECT campaign_id, day, CAST(impressions_7d AS BIGINT) AS impressions_7d, CAST(clicks_7d AS BIGINT) AS clicks_7d,
       CAST(((2 * 10000 * CAST(clicks_7d AS HUGEINT) + NULLIF(impressions_7d, 0)) // (2 * NULLIF(impressions_7d, 0))) * 0.01 AS DECIMAL(10,2)) AS ctr_7d_pct FROM r
