-- Users per campaign by the number of distinct impressions they saw.
WITH f AS (
  SELECT campaign_id, user_id, COUNT(DISTINCT impression_id) AS frequency FROM impressions
  WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00' AND user_id IS NOT NULL GROUP BY campaign_id, user_id
)
SELECT campaign_id, frequency, COUNT(*) AS users FROM f GROUP BY campaign_id, frequency
