-- Daily and cumulative realized spend per known campaign as a share of budget.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), d AS (
  SELECT p.campaign_id, c.budget, CAST(p.impression_time AT TIME ZONE 'UTC' AS DATE) AS day,
         SUM(COALESCE(p.impression_cost, 0) + COALESCE(p.cpc_amount, 0)) AS day_spend
  FROM p JOIN campaigns c ON c.campaign_id = p.campaign_id GROUP BY 1, 2, 3
), cum AS (
  SELECT *, SUM(day_spend) OVER (PARTITION BY campaign_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative_spend FROM d
)
SELECT campaign_id, day, CAST(day_spend AS DECIMAL(23,4)) AS day_spend, CAST(cumulative_spend AS DECIMAL(23,4)) AS cumulative_spend,
       CAST(SIGN(cumulative_spend) * ((2 * 10000 * ABS(CAST(cumulative_spend * 10000 AS HUGEINT)) + NULLIF(CAST(budget * 10000 AS HUGEINT), 0))
            // (2 * NULLIF(CAST(budget * 10000 AS HUGEINT), 0))) * 0.01 AS DECIMAL(20,2)) AS cumulative_pct
FROM cum
