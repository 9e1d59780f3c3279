-- Each charging point's totals with its station and canton. Facts are reduced before any join.
SELECT evse_id, n_days, day_occupancy, day_kwh, day_cars, mean_kwh,
    charging_station_id, canton_abbreviation
FROM (
    SELECT evse_id, count(*) AS n_days, sum(day_occupancy) AS day_occupancy,
        sum(day_kwh) AS day_kwh, sum(day_cars) AS day_cars, avg(day_kwh) AS mean_kwh
    FROM {database}.charging_stations_occupancy_day
    GROUP BY evse_id
)
LEFT JOIN {database}.charging_stations_static USING (evse_id)
LEFT JOIN {database}.postal_codes USING (id_postal_code)
