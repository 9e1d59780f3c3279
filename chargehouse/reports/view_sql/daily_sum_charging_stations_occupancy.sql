SELECT
    date,
    sum(day_occupancy) AS sum_occupancy,
    bround(round(sum(day_kwh), 6)) AS sum_kwh,
    sum(day_cars) AS sum_cars,
    round(round(try_divide(sum(day_occupancy), sum(day_cars)), 6)) AS avg_occupancy_per_car,
    bround(round(try_divide(sum(day_kwh), sum(day_cars)), 6)) AS avg_kwh_per_car,
    charging_station_id,
    coordinate_nord AS latitude,
    coordinate_east AS longitude
FROM {database}.charging_stations_occupancy_day
LEFT JOIN {database}.charging_stations_static USING (evse_id)
LEFT JOIN {database}.charging_stations_location USING (charging_station_id)
GROUP BY ALL
ORDER BY charging_station_id NULLS LAST, date
