-- Row, NULL and distinct counts of every column.
SELECT 'advertisers' AS table_name, 'advertiser_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(advertiser_id) AS null_count, COUNT(DISTINCT advertiser_id) AS distinct_count FROM advertisers
UNION ALL
SELECT 'advertisers' AS table_name, 'advertiser_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(advertiser_name) AS null_count, COUNT(DISTINCT advertiser_name) AS distinct_count FROM advertisers
UNION ALL
SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(campaign_id) AS null_count, COUNT(DISTINCT campaign_id) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'campaign_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(campaign_name) AS null_count, COUNT(DISTINCT campaign_name) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'advertiser_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(advertiser_id) AS null_count, COUNT(DISTINCT advertiser_id) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'budget' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(budget) AS null_count, COUNT(DISTINCT budget) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'remaining_budget' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(remaining_budget) AS null_count, COUNT(DISTINCT remaining_budget) AS distinct_count FROM campaigns
UNION ALL
SELECT 'locations' AS table_name, 'location_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(location_id) AS null_count, COUNT(DISTINCT location_id) AS distinct_count FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'location_name' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(location_name) AS null_count, COUNT(DISTINCT location_name) AS distinct_count FROM locations
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(user_id) AS null_count, COUNT(DISTINCT user_id) AS distinct_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'location_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(location_id) AS null_count, COUNT(DISTINCT location_id) AS distinct_count FROM users
UNION ALL
SELECT 'impressions' AS table_name, 'impression_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(impression_id) AS null_count, COUNT(DISTINCT impression_id) AS distinct_count FROM impressions
UNION ALL
SELECT 'impressions' AS table_name, 'campaign_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(campaign_id) AS null_count, COUNT(DISTINCT campaign_id) AS distinct_count FROM impressions
UNION ALL
SELECT 'impressions' AS table_name, 'user_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(user_id) AS null_count, COUNT(DISTINCT user_id) AS distinct_count FROM impressions
UNION ALL
SELECT 'impressions' AS table_name, 'impression_time' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(impression_time) AS null_count, COUNT(DISTINCT impression_time) AS distinct_count FROM impressions
UNION ALL
SELECT 'impressions' AS table_name, 'impression_cost' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(impression_cost) AS null_count, COUNT(DISTINCT impression_cost) AS distinct_count FROM impressions
UNION ALL
SELECT 'impressions' AS table_name, 'device_type' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(device_type) AS null_count, COUNT(DISTINCT device_type) AS distinct_count FROM impressions
UNION ALL
SELECT 'ad_clicks' AS table_name, 'click_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(click_id) AS null_count, COUNT(DISTINCT click_id) AS distinct_count FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'impression_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(impression_id) AS null_count, COUNT(DISTINCT impression_id) AS distinct_count FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'click_time' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(click_time) AS null_count, COUNT(DISTINCT click_time) AS distinct_count FROM ad_clicks
UNION ALL
SELECT 'ad_clicks' AS table_name, 'cpc_amount' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(cpc_amount) AS null_count, COUNT(DISTINCT cpc_amount) AS distinct_count FROM ad_clicks
