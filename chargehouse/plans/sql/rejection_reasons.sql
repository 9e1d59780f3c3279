WITH verdicts (table_name, flaw, is_stored) AS (
    SELECT 'charging_stations_static',
           CASE
               WHEN evse_id IS NULL THEN 'no EVSE id'
               WHEN code IS NULL THEN 'unreadable postal code'
               WHEN code NOT IN (SELECT postal_code FROM dim_postal_codes)
                   THEN 'unknown postal code'
           END,
           evse_id IN (SELECT evse_id FROM dim_evses)
    FROM register_codes
    UNION ALL
    SELECT 'charging_stations_location',
           CASE
               WHEN charging_station_id IS NULL THEN 'no station id'
               WHEN (abs(longitude) <= 180) IS NOT TRUE THEN 'no valid longitude'
               WHEN (abs(latitude) <= 90) IS NOT TRUE THEN 'no valid latitude'
           END,
           charging_station_id IN (SELECT charging_station_id FROM dim_station_locations)
    FROM station_locations
    UNION ALL
    SELECT 'measuring_points', CASE WHEN nr IS NULL THEN 'no counter number' END,
           nr IN (SELECT nr_measuring_point FROM dim_measuring_points)
    FROM counter_sites
    WHERE type_measuring_point IS DISTINCT FROM 'nur Online'
    UNION ALL
    SELECT 'electricity_production_plants',
           CASE
               WHEN xtf_id IS NULL THEN 'no plant id'
               WHEN post_code IS NULL THEN 'no postal code'
               WHEN municipality IS NULL THEN 'no municipality'
               WHEN canton IS NULL THEN 'no canton'
               WHEN id_sub_category IS NULL THEN 'unknown sub-category'
               WHEN isfinite(total_power) IS NOT TRUE THEN 'no finite power'
           END,
           xtf_id IN (SELECT xtf_id FROM fact_plants)
    FROM power_plants
    LEFT JOIN dim_energy_categories ON sub_category = name_sub_category
)
SELECT table_name, coalesce(flaw, 'conflicting rows share the key') AS reject_reason,
       count(*) AS n_rows
FROM verdicts
WHERE flaw IS NOT NULL OR NOT is_stored
GROUP BY ALL
