-- Advertiser ids sharing a name once case and outer white space are ignored.
WITH k AS (
  SELECT advertiser_id, advertiser_name, LOWER(regexp_replace(advertiser_name, '^\s+|\s+$', '', 'g')) AS name_key
  FROM advertisers WHERE advertiser_name IS NOT NULL
)
SELECT name_key, COUNT(DISTINCT advertiser_id) AS advertisers, list_sort(list(DISTINCT advertiser_id)) AS advertiser_ids,
       COUNT(DISTINCT advertiser_name) AS variants
FROM k GROUP BY name_key HAVING COUNT(DISTINCT advertiser_id) >= 2
