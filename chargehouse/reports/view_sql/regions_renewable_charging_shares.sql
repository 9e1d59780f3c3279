SELECT
    sum(sum_kwh_at_charging_stations) AS sum_kwh_at_charging_stations,
    sum(renewable_power_kwh) AS renewable_power_kwh,
    round(round(sum(try_divide(100 * sum_kwh_at_charging_stations, renewable_power_kwh)), 10), 4)
        AS percentage_renewable_energy,
    region_name
FROM {database}.cantons_renewable_charging_shares
LEFT JOIN {database}.regions_and_cantons USING (canton_abbreviation)
GROUP BY region_name
ORDER BY percentage_renewable_energy DESC NULLS FIRST
