SELECT
    sum_kwh AS sum_kwh_at_charging_stations,
    renewable_power_kwh,
    round(try_divide(100 * sum_kwh, renewable_power_kwh), 4) AS percentage_renewable_energy,
    canton_abbreviation
FROM {database}.canton_sum_charging_stations_occupancy
LEFT JOIN (
    SELECT canton_abbreviation,
        bround(round(sum(avg_monthly_production_kwh), 6)) AS renewable_power_kwh
    FROM {database}.electricity_production_plants
    WHERE id_sub_category IN ({renewables})
    GROUP BY canton_abbreviation
) USING (canton_abbreviation)
ORDER BY percentage_renewable_energy DESC NULLS FIRST
