WITH starts AS (
    SELECT evse_id, date
    FROM samples
    QUALIFY occupied AND NOT lag(occupied, 1, false) OVER (ORDER BY evse_id, sampled_at, seq)
), arrivals AS (
    SELECT evse_id, date, count(*) AS day_cars FROM starts GROUP BY ALL
)
SELECT evse_id, arrivals.date, daily_usage.date AS occupied_date, arrivals.day_cars, day_occupancy,
       day_occupancy / 60 * power_kw AS day_kwh
FROM arrivals
JOIN daily_usage USING (evse_id)
JOIN rated_power USING (evse_id)
WHERE evse_id <> '+41*002*152*1'
