WITH counts AS (
    SELECT 'status_log' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM status_log
    UNION ALL BY NAME
    SELECT 'evse_register' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (nullif(power_kw, 'NaN') AS power_kw) FROM evse_register)
    UNION ALL BY NAME
    SELECT 'station_locations' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (nullif(longitude, 'NaN') AS longitude,
               nullif(latitude, 'NaN') AS latitude)
        FROM station_locations
    )
    UNION ALL BY NAME
    SELECT 'zip_codes' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM zip_codes
    UNION ALL BY NAME
    SELECT 'electric_cars' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM electric_cars
    UNION ALL BY NAME
    SELECT 'counter_sites' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM counter_sites
    UNION ALL BY NAME
    SELECT 'traffic_counts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM traffic_counts
    UNION ALL BY NAME
    SELECT 'power_plants' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM plants_without_nan
)
SELECT table_name, column_name, n_rows, n_filled, n_filled < n_rows AS any_missing
FROM counts UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
