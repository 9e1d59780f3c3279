-- Station positions in radians.
SELECT charging_station_id, radians(coordinate_east) AS lon, radians(coordinate_nord) AS lat
FROM dim_station_locations
