-- Event ids held by more than one row, and whether the copies are identical.
SELECT 'impressions' AS table_name, impression_id AS event_id, COUNT(*) AS copies,
       COUNT(DISTINCT (campaign_id, user_id, impression_time, impression_cost, device_type)) = 1 AS identical
FROM impressions GROUP BY impression_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'ad_clicks', click_id, COUNT(*),
       COUNT(DISTINCT (impression_id, click_time, cpc_amount)) = 1
FROM ad_clicks GROUP BY click_id HAVING COUNT(*) >= 2
