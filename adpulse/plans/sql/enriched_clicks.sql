-- Attributed windowed clicks with campaign, advertiser and location attached.
SELECT cl.click_id, cl.impression_id, cl.click_time, cl.cpc_amount, i.campaign_id, i.user_id, i.impression_time,
       c.campaign_name, c.advertiser_id, a.advertiser_name, u.location_id, l.location_name
FROM ad_clicks cl JOIN impressions i ON i.impression_id = cl.impression_id
LEFT JOIN campaigns c ON c.campaign_id = i.campaign_id
LEFT JOIN advertisers a ON a.advertiser_id = c.advertiser_id
LEFT JOIN users u ON u.user_id = i.user_id
LEFT JOIN locations l ON l.location_id = u.location_id
WHERE cl.click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND cl.click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
