WITH needs AS (
    SELECT nr_measuring_point, rings.road, annual_average,
           charging_stations_1km + charging_stations_1_to_2km + charging_stations_2_to_5km
               AS evses_within_5km,
           annual_average / nullif(evses_within_5km, 0) AS vehicles_per_evse
    FROM counter_distance_rings rings
    JOIN counter_radians USING (nr_measuring_point)
    WHERE rings.road IS NOT NULL AND annual_average > 0
)
SELECT *, (row_number() OVER (
    PARTITION BY road
    ORDER BY vehicles_per_evse DESC NULLS FIRST, annual_average DESC, nr_measuring_point
))::INT AS need_rank
FROM needs
