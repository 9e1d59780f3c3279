SELECT evse_id, sum(day_cars) / 28 AS daily_cars, sum(day_occupancy) / 28 AS daily_occupancy,
       daily_occupancy / 60 * power_kw AS daily_kwh
FROM daily_usage
JOIN rated_power USING (evse_id)
WHERE power_kw IS NOT NULL
GROUP BY evse_id, power_kw
