WITH fleet AS (
    SELECT canton_abbreviation, sum(count_2021) AS cars FROM fact_electric_cars GROUP BY ALL
)
SELECT canton_abbreviation, canton_list.region_name,
       count(DISTINCT charging_station_id) AS n_stations, count(evse_id) AS n_evses,
       coalesce(sum(power), 0)::BIGINT AS installed_kw, coalesce(cars, 0)::BIGINT AS sum_ecars,
       sum_ecars / nullif(n_evses, 0) AS cars_per_evse,
       installed_kw / nullif(sum_ecars, 0) AS kw_per_car
FROM canton_list
LEFT JOIN placed_evses USING (canton_abbreviation)
LEFT JOIN fleet USING (canton_abbreviation)
GROUP BY canton_abbreviation, canton_list.region_name, cars
