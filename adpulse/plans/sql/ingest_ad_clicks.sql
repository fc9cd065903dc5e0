-- Distinct click rows.
SELECT DISTINCT click_id, impression_id, click_time, cpc_amount FROM ad_clicks
