-- Each advertiser's windowed impression spend and its share of all.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT a.advertiser_id, COALESCE(SUM(p.impression_cost), 0) AS imp
  FROM p JOIN campaigns c ON c.campaign_id = p.campaign_id JOIN advertisers a ON a.advertiser_id = c.advertiser_id
  GROUP BY a.advertiser_id
), t AS (SELECT SUM(imp) AS total FROM g)
SELECT advertiser_id, CAST(ROUND(imp, 2) AS DECIMAL(22,2)) AS impression_spend, CAST(SIGN(imp) * ((2 * 10000 * ABS(CAST(imp * 10000 AS HUGEINT)) + NULLIF(CAST(total * 10000 AS HUGEINT), 0)) // (2 * NULLIF(CAST(total * 10000 AS HUGEINT), 0))) * 0.01 AS DECIMAL(10,2)) AS share_pct FROM g, t
