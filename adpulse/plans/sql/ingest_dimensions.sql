-- Row counts and key checks of the dimension tables.
SELECT 'advertisers' AS table_name, COUNT(*) AS row_count, COUNT(*) - COUNT(advertiser_id) AS null_keys, COUNT(advertiser_id) - COUNT(DISTINCT advertiser_id) AS duplicate_keys FROM advertisers
UNION ALL
SELECT 'campaigns' AS table_name, COUNT(*) AS row_count, COUNT(*) - COUNT(campaign_id) AS null_keys, COUNT(campaign_id) - COUNT(DISTINCT campaign_id) AS duplicate_keys FROM campaigns
UNION ALL
SELECT 'locations' AS table_name, COUNT(*) AS row_count, COUNT(*) - COUNT(location_id) AS null_keys, COUNT(location_id) - COUNT(DISTINCT location_id) AS duplicate_keys FROM locations
UNION ALL
SELECT 'users' AS table_name, COUNT(*) AS row_count, COUNT(*) - COUNT(user_id) AS null_keys, COUNT(user_id) - COUNT(DISTINCT user_id) AS duplicate_keys FROM users
