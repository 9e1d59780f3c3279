SELECT nr_measuring_point, road, annual_average,
       count(*) FILTER (distance_km <= 1) AS charging_stations_1km,
       count(*) FILTER (distance_km > 1 AND distance_km <= 2) AS charging_stations_1_to_2km,
       count(*) FILTER (distance_km > 2 AND distance_km <= 5) AS charging_stations_2_to_5km,
       count(*) FILTER (distance_km > 5) AS charging_stations_5_to_10km
FROM counter_traffic_points
LEFT JOIN counter_evse_pairs USING (nr_measuring_point)
GROUP BY ALL
