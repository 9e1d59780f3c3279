SELECT * FROM (
    SELECT 'number_of_cars_day' AS export_name, evse_id, date, day_cars::DOUBLE AS amount
    FROM daily_usage
    UNION ALL
    SELECT 'occupied_day', evse_id, date, day_occupancy FROM daily_usage
    UNION ALL
    SELECT 'number_of_cars_per_day', evse_id, NULL, sum(day_cars) / 28
    FROM daily_usage GROUP BY evse_id
    UNION ALL
    SELECT 'occupied_daily', evse_id, NULL, sum(day_occupancy) / 28
    FROM daily_usage GROUP BY evse_id
)
WHERE amount > 0
