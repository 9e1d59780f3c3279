SELECT sum(shares.sum_kwh_at_charging_stations) AS sum_kwh_at_charging_stations,
       sum(shares.renewable_power_kwh) AS renewable_power_kwh,
       round(100 * sum(shares.sum_kwh_at_charging_stations / nullif(shares.renewable_power_kwh,
           0)), 4)
           AS percentage_renewable_energy,
       region_name
FROM canton_charging_shares shares
LEFT JOIN canton_list USING (canton_abbreviation)
GROUP BY region_name
