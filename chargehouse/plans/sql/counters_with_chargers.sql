SELECT nr_measuring_point, point_name, points.road, canton_abbreviation, points.annual_average,
       ring, n_evses
FROM (
    SELECT * FROM counter_distance_rings UNPIVOT (n_evses FOR ring IN (COLUMNS('^charging_')))
)
JOIN counter_traffic_points points USING (nr_measuring_point)
WHERE n_evses > 0
