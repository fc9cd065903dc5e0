-- Distinct click/impression pairs with the click stamped first.
SELECT DISTINCT cl.click_id, cl.impression_id, cl.click_time, i.impression_time,
       epoch_us(i.impression_time) - epoch_us(cl.click_time) AS lead_us
FROM ad_clicks cl JOIN impressions i ON i.impression_id = cl.impression_id
WHERE cl.click_time < i.impression_time
