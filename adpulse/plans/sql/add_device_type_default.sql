-- Every impression with a NULL device type set to the default.
SELECT impression_id, campaign_id, user_id, impression_time, impression_cost, COALESCE(device_type, 'desktop') AS device_type
FROM impressions
