WITH closest AS (
    SELECT *
    FROM station_distances
    WHERE other_id IN (SELECT charging_station_id FROM dim_evses WHERE power >= 50)
    QUALIFY row_number() OVER (
        PARTITION BY charging_station_id ORDER BY round(distance_km, 9), other_id
    ) = 1
)
SELECT charging_station_id, other_id AS nearest_station_id, distance_km
FROM dim_station_locations
LEFT JOIN closest USING (charging_station_id)
