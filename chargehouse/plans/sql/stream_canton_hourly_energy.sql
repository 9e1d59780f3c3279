SELECT canton_abbreviation, date_trunc('hour', sampled_at) AS hour_start,
       count(*) AS occupied_minutes, sum(power_kw / 60) AS kwh
FROM samples
JOIN rated_power USING (evse_id)
LEFT JOIN placed_evses USING (evse_id)
WHERE occupied AND evse_id <> '+41*002*152*1'
GROUP BY ALL
