SELECT main_category, beginning_of_operation, count(*) AS n_plants,
       coalesce(sum(total_power), 0) AS sum_power, avg(total_power) AS mean_power
FROM plants_without_nan
WHERE main_category IS NOT NULL AND beginning_of_operation IS NOT NULL
GROUP BY ALL
