-- Clicks and click revenue of every known user; only clicks are windowed.
SELECT u.user_id, COUNT(cl.click_id) AS total_clicks,
       CAST(ROUND(SUM(cl.cpc_amount), 2) AS DECIMAL(22,2)) AS generated_click_revenue
FROM users u
JOIN impressions i ON i.user_id = u.user_id
JOIN ad_clicks cl ON cl.impression_id = i.impression_id
WHERE cl.click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND cl.click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
GROUP BY u.user_id
