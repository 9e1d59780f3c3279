WITH cells (table_name, key_name, column_name, value) AS (
    SELECT 'postal_codes_backfill', 'id_postal_code', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM postal_codes_backfill)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_electric_cars', 'id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_electric_cars)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_measuring_points', 'nr_measuring_point', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_measuring_points)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_traffic', 'nr', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_traffic)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_plants', 'xtf_id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_plants)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
), parents (column_name, value) AS (
    SELECT 'canton_abbreviation', canton_abbreviation FROM dim_regions_cantons
    UNION SELECT 'nr_measuring_point', nr_measuring_point::VARCHAR FROM dim_measuring_points
    UNION SELECT 'id_postal_code', id_postal_code::VARCHAR FROM postal_codes_backfill
    UNION SELECT 'id_sub_category', id_sub_category::VARCHAR FROM dim_energy_categories
), judged AS (
    SELECT cells.*, parents.value IS NOT NULL AS has_parent,
           count(*) OVER (PARTITION BY table_name, cells.column_name, cells.value) > 1 AS is_shared
    FROM cells
    LEFT JOIN parents USING (column_name, value)
)
SELECT table_name, 'primary_key' AS rule, column_name,
       count(*) FILTER (value IS NULL OR is_shared) AS violations
FROM judged
WHERE column_name = key_name
GROUP BY ALL
UNION ALL
SELECT table_name, 'not_null', column_name, count(*) FILTER (value IS NULL)
FROM judged
WHERE column_name NOT IN ('backfilled', 'annual_average', 'avg_monthly_production_kwh')
GROUP BY ALL
UNION ALL
SELECT table_name, 'foreign_key', column_name, count(value) FILTER (NOT has_parent)
FROM judged
WHERE column_name <> key_name AND column_name IN (SELECT column_name FROM parents)
GROUP BY ALL
