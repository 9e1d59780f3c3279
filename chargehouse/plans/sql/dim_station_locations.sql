WITH versions AS (
    SELECT DISTINCT charging_station_id, longitude AS coordinate_east, latitude AS coordinate_nord
    FROM station_locations
    WHERE charging_station_id IS NOT NULL
      AND longitude BETWEEN -180 AND 180
      AND latitude BETWEEN -90 AND 90
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY charging_station_id) = 1
