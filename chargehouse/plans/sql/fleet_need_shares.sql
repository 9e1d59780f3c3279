WITH fleet AS (
    SELECT canton_abbreviation, sum(count_2021)::BIGINT AS sum_ecars
    FROM fact_electric_cars
    GROUP BY canton_abbreviation
)
SELECT sum_ecars,
       round(100 * sum_ecars * 2000 / nullif(renewable_power_kwh, 0), 2)
           AS percentage_2000_kwh_per_car_year,
       round(100 * sum_ecars * 2500 / nullif(renewable_power_kwh, 0), 2)
           AS percentage_2500_kwh_per_car_year,
       renewable_power_kwh, canton_abbreviation
FROM canton_charging_shares
LEFT JOIN fleet USING (canton_abbreviation)
