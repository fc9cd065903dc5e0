-- Pairs, clicks and spend per campaign, advertiser subtotal and grand total.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), k AS (
  SELECT c.advertiser_id, p.campaign_id, p.impression_id, p.click_id, p.impression_cost
  FROM p JOIN campaigns c ON c.campaign_id = p.campaign_id
)
SELECT CASE WHEN GROUPING(advertiser_id, campaign_id) = 0 THEN 'campaign'
            WHEN GROUPING(advertiser_id, campaign_id) = 1 THEN 'advertiser' ELSE 'total' END AS level,
       advertiser_id, campaign_id, COUNT(impression_id) AS impressions, COUNT(click_id) AS clicks,
       CAST(ROUND(COALESCE(SUM(impression_cost), 0), 2) AS DECIMAL(22,2)) AS impression_spend
FROM k GROUP BY ROLLUP (advertiser_id, campaign_id)
