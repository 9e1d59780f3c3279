SELECT evse_id, code AS postal_code, id_postal_code, canton_abbreviation, n_cantons
FROM register_codes
JOIN (SELECT *, count(*) OVER (PARTITION BY postal_code) AS n_cantons FROM dim_postal_codes) pairs
    ON pairs.postal_code = code
WHERE evse_id IS NOT NULL
