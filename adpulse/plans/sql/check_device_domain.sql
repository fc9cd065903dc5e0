-- Impressions whose stored device type is NULL or not exactly a domain value.
SELECT impression_id, device_type FROM impressions
WHERE device_type IS NULL OR device_type NOT IN ('mobile', 'desktop', 'tablet')
