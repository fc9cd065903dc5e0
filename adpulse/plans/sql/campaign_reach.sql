-- Distinct impressions, distinct users and frequency per stored campaign id.
WITH g AS (
  SELECT campaign_id, COUNT(DISTINCT impression_id) AS impressions, COUNT(DISTINCT user_id) AS reach
  FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00' GROUP BY campaign_id
)
SELECT campaign_id, impressions, reach,
       CAST(((2 * 100 * CAST(impressions AS HUGEINT) + NULLIF(reach, 0)) // (2 * NULLIF(reach, 0))) * 0.01 AS DECIMAL(20,2)) AS frequency
FROM g
