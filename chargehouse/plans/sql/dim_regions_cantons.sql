SELECT canton_abbreviation, canton_name, region_name, count(DISTINCT postleitzahl) AS n_postal_codes
FROM canton_list
LEFT JOIN zip_codes ON kanton = canton_abbreviation
GROUP BY ALL
