-- Missing and dangling references for each relationship.
SELECT 'campaigns' AS child_table, 'advertiser_id' AS child_column, 'advertisers' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.advertiser_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.advertiser_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM advertisers y WHERE y.advertiser_id = x.advertiser_id)) AS orphan_rows
FROM campaigns x
UNION ALL
SELECT 'users' AS child_table, 'location_id' AS child_column, 'locations' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.location_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations y WHERE y.location_id = x.location_id)) AS orphan_rows
FROM users x
UNION ALL
SELECT 'impressions' AS child_table, 'campaign_id' AS child_column, 'campaigns' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.campaign_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns y WHERE y.campaign_id = x.campaign_id)) AS orphan_rows
FROM impressions x
UNION ALL
SELECT 'impressions' AS child_table, 'user_id' AS child_column, 'users' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.user_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users y WHERE y.user_id = x.user_id)) AS orphan_rows
FROM impressions x
UNION ALL
SELECT 'ad_clicks' AS child_table, 'impression_id' AS child_column, 'impressions' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.impression_id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.impression_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM impressions y WHERE y.impression_id = x.impression_id)) AS orphan_rows
FROM ad_clicks x
