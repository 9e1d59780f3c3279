WITH report_rows (report, is_mean, amounts) AS (
    SELECT 'daily_average_charging_stations_occupancy', true, [avg_occupancy, avg_kwh, avg_cars]
    FROM station_daily_averages
    UNION ALL SELECT 'sum_charging_stations_occupancy', false, [sum_occupancy, sum_kwh, sum_cars]
    FROM station_totals
    UNION ALL SELECT 'daily_sum_charging_stations_occupancy', false,
        [sum_occupancy, sum_kwh, sum_cars]
    FROM station_daily_totals
    UNION ALL SELECT 'canton_sum_charging_stations_occupancy', false,
        [sum_occupancy, sum_kwh, sum_cars]
    FROM canton_totals
    UNION ALL SELECT 'region_sum_charging_stations_occupancy', false,
        [sum_occupancy, sum_kwh, sum_cars]
    FROM region_totals
), base_rows (is_mean, amounts) AS (
    SELECT false, [day_occupancy, day_kwh, day_cars] FROM fact_occupancy_day
    UNION ALL
    SELECT true, [avg(day_occupancy), avg(day_kwh), avg(day_cars)]
    FROM fact_occupancy_day
    GROUP BY evse_id
), measures (place, measure_name) AS (
    VALUES (1, 'occupancy'), (2, 'kwh'), (3, 'cars')
), reported AS (
    SELECT report, is_mean, measure_name,
           coalesce(sum(amounts[place]), 0) AS report_total, count(*) / 2 AS allowed_gap
    FROM report_rows, measures
    GROUP BY ALL
), bases AS (
    SELECT is_mean, measure_name, coalesce(sum(amounts[place]), 0) AS base_total
    FROM base_rows, measures
    GROUP BY ALL
)
SELECT report, measure_name, base_total, report_total, allowed_gap,
       abs(base_total - report_total) <= allowed_gap + 0.001 AS reconciled
FROM reported
JOIN bases USING (is_mean, measure_name)
