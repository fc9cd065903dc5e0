WITH daily AS (
  SELECT campaign_id, CAST(impression_time AS DATE) AS day, count(DISTINCT impression_id) AS n
  FROM impressions GROUP BY ALL
), known AS (
  SELECT campaign_id, min(day) AS first_day FROM daily SEMI JOIN campaigns USING (campaign_id) GROUP BY ALL
), filled AS (
  SELECT campaign_id, day, coalesce(n, 0) AS n
  FROM (
    SELECT campaign_id, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM daily), INTERVAL 1 DAY)) AS DATE) AS day
    FROM known
  ) LEFT JOIN daily USING (campaign_id, day)
), compared AS (
  SELECT a.campaign_id, a.day, a.n, count(*) AS days_before, median(b.n) AS usual
  FROM filled a JOIN filled b ON a.campaign_id = b.campaign_id AND b.day BETWEEN a.day - 7 AND a.day - 1
  GROUP BY ALL
)
SELECT campaign_id, day, n AS impressions, CAST(usual AS BIGINT) AS usual
FROM compared
WHERE days_before = 7 AND (n > 3 * usual OR 3 * n < usual) AND abs(n - usual) >= 10
