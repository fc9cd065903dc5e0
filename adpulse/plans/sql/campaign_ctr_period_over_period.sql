-- CTR per known campaign in the window and in the 30 days before it.
WITH i AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), cl AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), p AS (
  SELECT i.*, cl.click_id, cl.click_time, cl.cpc_amount FROM i LEFT JOIN cl ON cl.impression_id = i.impression_id
), pi AS (
  SELECT * FROM impressions WHERE impression_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND impression_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), pc AS (
  SELECT * FROM ad_clicks WHERE click_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00' AND click_time < TIMESTAMPTZ '2024-10-01 00:00:00+00'
), pp AS (
  SELECT pi.campaign_id, pi.impression_id, pc.click_id FROM pi LEFT JOIN pc ON pc.impression_id = pi.impression_id
), cur AS (
  SELECT campaign_id, COUNT(impression_id) AS impressions, COUNT(click_id) AS clicks FROM p GROUP BY campaign_id
), pri AS (
  SELECT campaign_id, COUNT(impression_id) AS prior_impressions, COUNT(click_id) AS prior_clicks FROM pp GROUP BY campaign_id
), j AS (
  SELECT COALESCE(cur.campaign_id, pri.campaign_id) AS campaign_id, COALESCE(impressions, 0) AS impressions,
         COALESCE(clicks, 0) AS clicks, COALESCE(prior_impressions, 0) AS prior_impressions, COALESCE(prior_clicks, 0) AS prior_clicks
  FROM cur FULL JOIN pri ON cur.campaign_id = pri.campaign_id
), r AS (
  SELECT j.*, CAST(((2 * 10000 * CAST(clicks AS HUGEINT) + NULLIF(impressions, 0)) // (2 * NULLIF(impressions, 0))) * 0.01 AS DECIMAL(10,2)) AS ctr_pct, CAST(((2 * 10000 * CAST(prior_clicks AS HUGEINT) + NULLIF(prior_impressions, 0)) // (2 * NULLIF(prior_impressions, 0))) * 0.01 AS DECIMAL(10,2)) AS prior_ctr_pct
  FROM j WHERE campaign_id IN (SELECT campaign_id FROM campaigns)
)
SELECT campaign_id, impressions, clicks, ctr_pct, prior_impressions, prior_clicks, prior_ctr_pct,
       CAST(ctr_pct - prior_ctr_pct AS DECIMAL(11,2)) AS change_pts FROM r
