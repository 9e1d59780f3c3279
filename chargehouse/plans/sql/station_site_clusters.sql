WITH RECURSIVE links AS (
    SELECT charging_station_id, other_id FROM station_distances WHERE distance_km <= 0.05
), reached (origin, member) AS (
    SELECT charging_station_id, charging_station_id FROM dim_station_locations
    UNION
    SELECT origin, other_id FROM reached JOIN links ON member = charging_station_id
)
SELECT origin AS charging_station_id, min(member) AS site_id, count(*) AS site_size
FROM reached
GROUP BY origin
