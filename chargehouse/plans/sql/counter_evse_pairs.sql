SELECT nr_measuring_point, evse_id,
       2 * 6371 * asin(least(1, sqrt(
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
       ))) AS distance_km
FROM counter_radians a
CROSS JOIN station_radians b
JOIN dim_evses USING (charging_station_id)
WHERE distance_km <= 10
