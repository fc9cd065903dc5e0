-- Each advertiser's known campaigns with the largest windowed click spend.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), g AS (
  SELECT c.advertiser_id, c.campaign_id, CAST(COALESCE(SUM(p.cpc_amount), 0) AS DECIMAL(22,4)) AS click_spend
  FROM p JOIN campaigns c ON c.campaign_id = p.campaign_id GROUP BY 1, 2
)
SELECT advertiser_id, campaign_id, click_spend FROM g
WHERE click_spend = (SELECT MAX(click_spend) FROM g h WHERE h.advertiser_id = g.advertiser_id)
