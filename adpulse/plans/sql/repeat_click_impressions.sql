-- Impression ids with two or more distinct clicks.
SELECT impression_id, COUNT(DISTINCT click_id) AS click_count, MIN(click_time) AS first_click_time, MAX(click_time) AS last_click_time
FROM ad_clicks GROUP BY impression_id HAVING COUNT(DISTINCT click_id) >= 2
