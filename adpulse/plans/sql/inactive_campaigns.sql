-- Campaigns without a windowed impression, with their last impression ever.
SELECT c.campaign_id, c.campaign_name, c.advertiser_id,
       (SELECT MAX(i.impression_time) FROM impressions i WHERE i.campaign_id = c.campaign_id) AS last_impression_time
FROM campaigns c
WHERE NOT EXISTS (SELECT 1 FROM impressions i WHERE i.campaign_id = c.campaign_id
                  AND i.impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND i.impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00')
