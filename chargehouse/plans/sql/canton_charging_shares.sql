WITH production AS (
    SELECT canton_abbreviation, round_even(round(sum(avg_monthly_production_kwh), 6), 0) AS kwh
    FROM fact_plants
    WHERE id_sub_category IN (1, 3, 6, 8)
    GROUP BY canton_abbreviation
)
SELECT sum_kwh AS sum_kwh_at_charging_stations, kwh AS renewable_power_kwh,
       round(100 * sum_kwh / nullif(kwh, 0), 4) AS percentage_renewable_energy, canton_abbreviation
FROM canton_totals
LEFT JOIN production USING (canton_abbreviation)
