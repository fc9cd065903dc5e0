WITH clicked AS (
    SELECT DISTINCT click_id, click_time, user_id, campaign_id, advertiser_id
    FROM ad_clicks JOIN impressions USING (impression_id) JOIN campaigns USING (campaign_id)
    WHERE click_time >= TIMESTAMP '2024-10-01' AND click_time < TIMESTAMP '2024-10-31' AND user_id IS NOT NULL
), assisted AS (
    SELECT DISTINCT click_id, other.campaign_id
    FROM clicked
    JOIN campaigns other ON other.advertiser_id = clicked.advertiser_id AND other.campaign_id <> clicked.campaign_id
    JOIN impressions seen ON seen.campaign_id = other.campaign_id AND seen.user_id = clicked.user_id
    WHERE seen.impression_time < click_time AND seen.impression_time >= click_time - INTERVAL 7 DAY
)
SELECT campaign_id, CAST(sum(own) AS BIGINT) AS own_clicks, CAST(sum(assist) AS BIGINT) AS assisted_clicks
FROM (SELECT campaign_id, 1 AS own, 0 AS assist FROM clicked UNION ALL SELECT campaign_id, 0, 1 FROM assisted)
GROUP BY campaign_id
