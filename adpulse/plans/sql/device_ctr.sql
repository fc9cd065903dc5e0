-- Click-through rate per normalized device type over [2024-10-01, 2024-10-31).
WITH i AS (
  SELECT impression_id, COALESCE(LOWER(TRIM(device_type)), 'desktop') AS device_type
  FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), g AS (
  SELECT i.device_type, COUNT(i.impression_id) AS impressions, COUNT(cl.click_id) AS clicks
  FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
  WHERE i.device_type IN ('mobile', 'desktop', 'tablet')
  GROUP BY i.device_type
)
SELECT device_type, impressions, clicks,
       CAST(((2 * 10000 * CAST(clicks AS HUGEINT) + impressions) // (2 * impressions)) * 0.01 AS DECIMAL(10,2)) AS ctr_pct
FROM g ORDER BY ctr_pct DESC, device_type
