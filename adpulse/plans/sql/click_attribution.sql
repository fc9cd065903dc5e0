-- Each windowed click with each impression row of its id, of any time.
SELECT cl.click_id, cl.impression_id, cl.click_time, cl.cpc_amount, i.campaign_id, i.user_id, i.impression_time
FROM ad_clicks cl JOIN impressions i ON i.impression_id = cl.impression_id
WHERE cl.click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND cl.click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
