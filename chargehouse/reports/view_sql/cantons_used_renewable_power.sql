SELECT
    sum_ecars,
    round(try_divide(100 * (sum_ecars * 2000D), renewable_power_kwh), 2)
        AS percentage_2000_kwh_per_car_year,
    round(try_divide(100 * (sum_ecars * 2500D), renewable_power_kwh), 2)
        AS percentage_2500_kwh_per_car_year,
    renewable_power_kwh,
    canton_abbreviation
FROM {database}.cantons_renewable_charging_shares
LEFT JOIN (
    SELECT canton_abbreviation, sum(count_2021) AS sum_ecars
    FROM {database}.electric_cars_21
    GROUP BY canton_abbreviation
) USING (canton_abbreviation)
ORDER BY percentage_2500_kwh_per_car_year DESC NULLS FIRST
