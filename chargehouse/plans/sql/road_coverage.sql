SELECT road AS national_road, coalesce(sum(annual_average), 0)::BIGINT AS monthly_traffic_average,
       sum(COLUMNS('^charging_stations_'))::BIGINT
FROM counter_distance_rings
WHERE road IS NOT NULL AND annual_average IS DISTINCT FROM 0
GROUP BY road
