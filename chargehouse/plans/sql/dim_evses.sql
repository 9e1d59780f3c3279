WITH last_keys AS (
    SELECT postal_code AS code, max(id_postal_code) AS id_postal_code
    FROM dim_postal_codes
    GROUP BY ALL
), versions AS (
    SELECT DISTINCT evse_id, charging_station_id, operator_id, city, street,
           try_cast(trunc(power_kw) AS INT) AS power, id_postal_code
    FROM register_codes
    JOIN last_keys USING (code)
    WHERE evse_id IS NOT NULL
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY evse_id) = 1
