-- Clicks whose impression id names no impression.
SELECT * FROM ad_clicks cl WHERE NOT EXISTS (SELECT 1 FROM impressions i WHERE i.impression_id = cl.impression_id)
