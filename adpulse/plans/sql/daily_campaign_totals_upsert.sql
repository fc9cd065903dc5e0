-- Per stored campaign and UTC day: distinct impressions and the distinct clicks on them.
WITH i AS (SELECT DISTINCT impression_id, campaign_id, impression_time, impression_cost FROM impressions),
c AS (SELECT DISTINCT click_id, impression_id, cpc_amount FROM ad_clicks),
k AS (SELECT impression_id, COUNT(*) AS n, SUM(cpc_amount) AS amount FROM c GROUP BY impression_id)
SELECT i.campaign_id, CAST(i.impression_time AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) AS impressions, CAST(COALESCE(SUM(k.n), 0) AS BIGINT) AS clicks,
       CAST(COALESCE(SUM(i.impression_cost), 0) AS DECIMAL(22,4)) AS impression_spend,
       CAST(COALESCE(SUM(k.amount), 0) AS DECIMAL(22,4)) AS click_spend
FROM i LEFT JOIN k ON k.impression_id = i.impression_id
GROUP BY 1, 2
