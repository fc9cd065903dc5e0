-- Distinct impressions with normalized device types; rows outside the domain set aside.
SELECT * FROM (
  SELECT DISTINCT impression_id, campaign_id, user_id, impression_time, impression_cost,
         COALESCE(LOWER(TRIM(device_type)), 'desktop') AS device_type
  FROM impressions
) WHERE device_type IN ('mobile', 'desktop', 'tablet')
