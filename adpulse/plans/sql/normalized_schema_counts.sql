WITH adv AS (SELECT DISTINCT * FROM advertisers),
loc AS (SELECT DISTINCT * FROM locations),
camp AS (
    SELECT *, advertiser_id IS NULL OR advertiser_id IN (SELECT advertiser_id FROM adv) AS fits
    FROM (SELECT DISTINCT * FROM campaigns)
),
usr AS (
    SELECT *, location_id IS NULL OR location_id IN (SELECT location_id FROM loc) AS fits
    FROM (SELECT DISTINCT * FROM users)
),
imp AS (
    SELECT *, (campaign_id IS NULL OR campaign_id IN (SELECT campaign_id FROM camp WHERE fits))
        AND (user_id IS NULL OR user_id IN (SELECT user_id FROM usr WHERE fits))
        AND lower(trim(coalesce(device_type, 'desktop'))) IN ('mobile', 'desktop', 'tablet') AS fits
    FROM (SELECT DISTINCT * FROM impressions)
),
clk AS (
    SELECT *, impression_id IS NULL OR impression_id IN (SELECT impression_id FROM imp WHERE fits) AS fits
    FROM (SELECT DISTINCT * FROM ad_clicks)
),
checked AS (
    SELECT 'advertisers' AS table_name, (SELECT count(*) FROM advertisers) AS rows_read, count(*) AS kinds, count(*) AS loaded FROM adv
    UNION ALL SELECT 'locations', (SELECT count(*) FROM locations), count(*), count(*) FROM loc
    UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), count(*), count(*) FILTER (fits) FROM camp
    UNION ALL SELECT 'users', (SELECT count(*) FROM users), count(*), count(*) FILTER (fits) FROM usr
    UNION ALL SELECT 'impressions', (SELECT count(*) FROM impressions), count(*), count(*) FILTER (fits) FROM imp
    UNION ALL SELECT 'ad_clicks', (SELECT count(*) FROM ad_clicks), count(*), count(*) FILTER (fits) FROM clk
)
SELECT table_name, rows_read, rows_read - kinds AS rows_repeated, kinds - loaded AS rows_rejected, loaded AS rows_loaded
FROM checked
