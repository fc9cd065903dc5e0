SELECT campaign_id, user_id, min(impression_time) AS first_breach_at, max(shown) AS highest_count
FROM (
    SELECT campaign_id, user_id, impression_time, count(*) OVER (
        PARTITION BY campaign_id, user_id ORDER BY impression_time
        RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW
    ) AS shown
    FROM (SELECT DISTINCT impression_id, campaign_id, user_id, impression_time FROM impressions WHERE user_id IS NOT NULL)
)
WHERE shown > 3
GROUP BY campaign_id, user_id
