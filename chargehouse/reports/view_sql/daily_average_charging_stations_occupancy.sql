SELECT
    round(round(sum(day_occupancy / n_days), 6)) AS avg_occupancy,
    bround(round(sum(mean_kwh), 6)) AS avg_kwh,
    round(round(sum(day_cars / n_days), 6)) AS avg_cars,
    round(round(try_divide(sum(day_occupancy / n_days), sum(day_cars / n_days)), 6))
        AS avg_occupancy_per_car,
    bround(round(try_divide(sum(mean_kwh), sum(day_cars / n_days)), 6)) AS avg_kwh_per_car,
    charging_station_id,
    coordinate_nord AS latitude,
    coordinate_east AS longitude
FROM {database}.evse_occupancy_totals
LEFT JOIN {database}.charging_stations_location USING (charging_station_id)
GROUP BY ALL
ORDER BY avg_kwh DESC NULLS FIRST
