WITH kept AS (
    SELECT * FROM placed_facts WHERE charging_station_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM kept
), days AS (
    SELECT charging_station_id, date, coalesce(sum(day_occupancy), 0)::BIGINT AS day_occupancy,
           coalesce(sum(day_cars), 0) AS cars
    FROM (SELECT DISTINCT charging_station_id FROM kept)
    CROSS JOIN calendar
    LEFT JOIN kept USING (charging_station_id, date)
    GROUP BY ALL
), weeks AS (
    SELECT charging_station_id, date, day_occupancy,
           if(count(*) OVER week = 7, sum(day_occupancy) OVER week, NULL)::BIGINT AS week_occupancy,
           if(count(*) OVER week = 7, sum(cars) OVER week, NULL)::BIGINT AS week_cars
    FROM days
    WINDOW week AS (PARTITION BY charging_station_id ORDER BY date ROWS 6 PRECEDING)
)
SELECT *, week_occupancy - lag(week_occupancy, 7) OVER (
    PARTITION BY charging_station_id ORDER BY date
) AS week_change
FROM weeks
