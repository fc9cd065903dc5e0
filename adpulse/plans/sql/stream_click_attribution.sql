-- Each distinct click with its distinct impression.
WITH i AS (SELECT DISTINCT impression_id, campaign_id, user_id, impression_time FROM impressions),
c AS (SELECT DISTINCT click_id, impression_id, click_time, cpc_amount FROM ad_clicks)
SELECT c.click_id, c.impression_id, c.click_time, c.cpc_amount, i.campaign_id, i.user_id, i.impression_time
FROM c JOIN i ON i.impression_id = c.impression_id
