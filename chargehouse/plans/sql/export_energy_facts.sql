SELECT used.*, power_kw AS power, occupancy / 60 * power_kw AS kwh
FROM (
    SELECT 'df_merged_day_complete' AS export_name, evse_id, date,
           day_cars::DOUBLE AS cars, day_occupancy::DOUBLE AS occupancy
    FROM daily_usage
    UNION ALL
    SELECT 'df_merged_days_complete', evse_id, NULL, sum(day_cars) / 28, sum(day_occupancy) / 28
    FROM daily_usage GROUP BY evse_id
) used
JOIN rated_power USING (evse_id)
