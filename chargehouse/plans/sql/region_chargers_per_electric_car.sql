SELECT *, sum_ecars / nullif(n_evses, 0) AS cars_per_evse,
       installed_kw / nullif(sum_ecars, 0) AS kw_per_car
FROM (
    SELECT region_name, sum(n_stations)::BIGINT AS n_stations, sum(n_evses)::BIGINT AS n_evses,
           sum(installed_kw)::BIGINT AS installed_kw, sum(sum_ecars)::BIGINT AS sum_ecars
    FROM chargers_per_electric_car
    GROUP BY region_name
)
