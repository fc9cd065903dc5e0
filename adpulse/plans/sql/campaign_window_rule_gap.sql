-- Windowed clicks per campaign under both window rules.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), s AS (
  SELECT campaign_id, COUNT(click_id) AS strict_clicks FROM p GROUP BY campaign_id
), o AS (
  SELECT i.campaign_id, COUNT(*) AS click_only_clicks
  FROM ad_clicks x JOIN impressions i ON i.impression_id = x.impression_id
  WHERE x.click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND x.click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00' GROUP BY i.campaign_id
)
SELECT COALESCE(s.campaign_id, o.campaign_id) AS campaign_id, COALESCE(strict_clicks, 0) AS strict_clicks,
       COALESCE(click_only_clicks, 0) AS click_only_clicks, COALESCE(click_only_clicks, 0) - COALESCE(strict_clicks, 0) AS gap
FROM s FULL JOIN o ON s.campaign_id = o.campaign_id
WHERE COALESCE(strict_clicks, 0) > 0 OR COALESCE(click_only_clicks, 0) > 0
