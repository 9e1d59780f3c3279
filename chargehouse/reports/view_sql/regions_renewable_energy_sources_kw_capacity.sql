SELECT
    sum(renewable_kw) AS renewable_power_region_kw,
    sum(total_kw) AS total_power_region_kw,
    try_divide(sum(renewable_kw), sum(total_kw)) AS share_renewables,
    region_name
FROM (
    SELECT canton_abbreviation,
        bround(round(sum(total_power) FILTER (WHERE id_sub_category IN ({renewables})), 6))
            AS renewable_kw,
        bround(round(sum(total_power), 6)) AS total_kw
    FROM {database}.electricity_production_plants
    GROUP BY canton_abbreviation
)
LEFT JOIN {database}.regions_and_cantons USING (canton_abbreviation)
WHERE renewable_kw IS NOT NULL
GROUP BY region_name
ORDER BY region_name NULLS LAST
