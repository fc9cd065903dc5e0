-- Sessions of distinct windowed impressions per user, split at gaps over 30 minutes.
WITH d AS (
  SELECT DISTINCT impression_id, user_id, impression_time FROM impressions
  WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00' AND user_id IS NOT NULL
), f AS (
  SELECT *, CASE WHEN epoch_us(impression_time) - LAG(epoch_us(impression_time)) OVER (PARTITION BY user_id ORDER BY impression_time, impression_id) <= 1800000000
                 THEN 0 ELSE 1 END AS new_session
  FROM d
), s AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY user_id ORDER BY impression_time, impression_id ROWS UNBOUNDED PRECEDING) AS sid FROM f
), c AS (
  SELECT impression_id, COUNT(DISTINCT click_id) AS n FROM ad_clicks
  WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00' GROUP BY impression_id
)
SELECT user_id, MIN(impression_time) AS session_start, MAX(impression_time) AS session_end, COUNT(*) AS impressions,
       COALESCE(SUM(c.n), 0) AS clicks
FROM s LEFT JOIN c ON c.impression_id = s.impression_id
GROUP BY user_id, sid
