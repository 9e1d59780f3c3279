SELECT * FROM (
    SELECT 'evse_register' AS table_name, evse_id AS key_value,
           count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM evse_register t GROUP BY evse_id
    UNION ALL SELECT 'station_locations', charging_station_id, count(*), count(DISTINCT t)
    FROM station_locations t GROUP BY charging_station_id
    UNION ALL SELECT 'zip_codes', postleitzahl::VARCHAR, count(*), count(DISTINCT t)
    FROM zip_codes t GROUP BY postleitzahl
    UNION ALL SELECT 'counter_sites', nr::VARCHAR, count(*), count(DISTINCT t)
    FROM counter_sites t GROUP BY nr
    UNION ALL SELECT 'power_plants', xtf_id::VARCHAR, count(*), count(DISTINCT t)
    FROM power_plants t GROUP BY xtf_id
)
WHERE key_value IS NOT NULL AND n_rows > 1
