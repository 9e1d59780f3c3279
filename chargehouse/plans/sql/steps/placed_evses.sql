-- The EVSE dimension with canton and region.
SELECT dim_evses.*, canton_abbreviation, region_name
FROM dim_evses
JOIN dim_postal_codes USING (id_postal_code)
LEFT JOIN canton_list USING (canton_abbreviation)
