-- The haversine distance between every two different stations.
SELECT a.charging_station_id, b.charging_station_id AS other_id,
       2 * 6371 * asin(least(1, sqrt(
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
       ))) AS distance_km
FROM station_radians a
JOIN station_radians b ON a.charging_station_id <> b.charging_station_id
