SELECT row_number() OVER (ORDER BY postleitzahl, kanton) AS id_postal_code,
       postleitzahl AS postal_code, kanton AS canton_abbreviation
FROM (SELECT DISTINCT postleitzahl, kanton FROM zip_codes)
WHERE postleitzahl IS NOT NULL AND kanton NOT IN ('FL', 'DE', 'IT')
