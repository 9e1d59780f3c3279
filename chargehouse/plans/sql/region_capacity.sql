WITH cantons AS (
    SELECT canton_abbreviation,
           round_even(round(sum(total_power) FILTER (id_sub_category IN (1, 3, 6, 8)), 6), 0)
               AS renewable,
           round_even(round(sum(total_power), 6), 0) AS overall
    FROM fact_plants
    GROUP BY canton_abbreviation
)
SELECT sum(renewable) AS renewable_power_region_kw, sum(overall) AS total_power_region_kw,
       sum(renewable) / nullif(sum(overall), 0) AS share_renewables, region_name
FROM cantons
LEFT JOIN canton_list USING (canton_abbreviation)
WHERE renewable IS NOT NULL
GROUP BY region_name
