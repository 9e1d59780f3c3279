WITH last_keys AS (
    SELECT postal_code AS post_code, max(id_postal_code) AS id_postal_code
    FROM postal_codes_backfill
    GROUP BY ALL
), versions AS (
    SELECT DISTINCT xtf_id, id_postal_code, municipality, canton AS canton_abbreviation,
           id_sub_category, total_power
    FROM power_plants
    JOIN last_keys USING (post_code)
    JOIN dim_energy_categories ON sub_category = name_sub_category
    WHERE xtf_id IS NOT NULL
      AND municipality IS NOT NULL
      AND canton IS NOT NULL
      AND isfinite(total_power)
)
SELECT *,
       total_power * 24 * 30 * CASE id_sub_category
           WHEN 1 THEN 0.2692 WHEN 3 THEN 0.2922 WHEN 6 THEN 0.1005 WHEN 8 THEN 0.1875
       END AS avg_monthly_production_kwh
FROM versions
QUALIFY count(*) OVER (PARTITION BY xtf_id) = 1
