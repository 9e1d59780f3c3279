-- The five rounded usage measures at each level that a report shows.
SELECT CASE
           WHEN grouping(date) = 0 THEN 'station day'
           WHEN grouping(charging_station_id) = 0 THEN 'station'
           WHEN grouping(canton_abbreviation) = 0 THEN 'canton'
           ELSE 'region'
       END AS level,
       date, charging_station_id, canton_abbreviation, region_name,
       sum(day_occupancy)::BIGINT AS sum_occupancy,
       round_even(round(sum(day_kwh), 6), 0) AS sum_kwh,
       sum(day_cars)::BIGINT AS sum_cars,
       round(round(sum(day_occupancy) / nullif(sum(day_cars), 0), 6)) AS avg_occupancy_per_car,
       round_even(round(sum(day_kwh) / nullif(sum(day_cars), 0), 6), 0) AS avg_kwh_per_car
FROM placed_facts
GROUP BY GROUPING SETS (
    (charging_station_id, date), (charging_station_id), (canton_abbreviation), (region_name)
)
