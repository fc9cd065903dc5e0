-- First instant each campaign's realized spend passes 80% of a positive budget.
WITH i AS (SELECT DISTINCT impression_id, campaign_id, impression_time, impression_cost FROM impressions),
c AS (SELECT DISTINCT click_id, impression_id, click_time, cpc_amount FROM ad_clicks),
e AS (
  SELECT campaign_id, impression_time AS ts, COALESCE(impression_cost, 0) AS amount FROM i
  UNION ALL
  SELECT i.campaign_id, c.click_time, COALESCE(c.cpc_amount, 0) FROM c JOIN i ON i.impression_id = c.impression_id
), s AS (
  SELECT campaign_id, ts, SUM(amount) AS amount FROM e GROUP BY 1, 2
), r AS (
  SELECT s.campaign_id, s.ts, k.budget,
         SUM(s.amount) OVER (PARTITION BY s.campaign_id ORDER BY s.ts ROWS UNBOUNDED PRECEDING) AS cum
  FROM s JOIN campaigns k ON k.campaign_id = s.campaign_id WHERE k.budget > 0
)
SELECT campaign_id, MIN(ts) AS crossed_at, ANY_VALUE(budget) AS budget FROM r WHERE cum * 100 > 80 * budget GROUP BY 1
