-- Click delays per campaign over distinct clicks and impressions.
WITH i AS (SELECT DISTINCT * FROM impressions), cl AS (SELECT DISTINCT * FROM ad_clicks), m AS (
  SELECT i.campaign_id, epoch_us(cl.click_time) - epoch_us(i.impression_time) AS d
  FROM cl JOIN i ON i.impression_id = cl.impression_id
), r AS (
  SELECT campaign_id, d, ROW_NUMBER() OVER (PARTITION BY campaign_id ORDER BY d) AS rn, COUNT(*) OVER (PARTITION BY campaign_id) AS n FROM m
)
SELECT campaign_id, COUNT(*) AS clicks, MIN(d) / 1000000.0 AS min_delay_s,
       MAX(CASE WHEN rn = (n + 1) // 2 THEN d END) / 1000000.0 AS median_delay_s,
       MAX(d) / 1000000.0 AS max_delay_s, COUNT(*) FILTER (WHERE d < 0) AS negative_delays
FROM r GROUP BY campaign_id
