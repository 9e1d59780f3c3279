SELECT *, false AS backfilled FROM dim_postal_codes
UNION ALL
SELECT (SELECT count(*) FROM dim_postal_codes) + row_number() OVER (ORDER BY post_code, canton),
       post_code, canton, true
FROM (SELECT DISTINCT post_code, canton FROM power_plants)
WHERE post_code IS NOT NULL
  AND canton IS NOT NULL
  AND post_code NOT IN (SELECT postal_code FROM dim_postal_codes)
