-- Distinct impressions and spend per stored campaign and UTC hour.
WITH i AS (SELECT DISTINCT impression_id, campaign_id, impression_time, impression_cost FROM impressions)
SELECT campaign_id, date_trunc('hour', impression_time AT TIME ZONE 'UTC') AS window_start, COUNT(*) AS impressions,
       CAST(COALESCE(SUM(impression_cost), 0) AS DECIMAL(22,4)) AS impression_spend
FROM i GROUP BY 1, 2
