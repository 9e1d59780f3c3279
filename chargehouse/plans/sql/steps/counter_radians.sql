-- Warehouse counters that have a position, in radians.
SELECT DISTINCT nr_measuring_point, radians(longitude) AS lon, radians(latitude) AS lat
FROM dim_measuring_points
JOIN reproject_counters USING (coordinate_east, coordinate_nord)
