SELECT daily_usage.*, day_occupancy / 60 * power_kw AS day_kwh
FROM daily_usage
JOIN rated_power USING (evse_id)
WHERE evse_id <> '+41*002*152*1'
