WITH means AS (
    SELECT evse_id, charging_station_id,
           avg(day_occupancy) AS minutes, avg(day_kwh) AS kwh, avg(day_cars) AS cars
    FROM placed_facts
    GROUP BY ALL
)
SELECT round(round(sum(minutes), 6)) AS avg_occupancy,
       round_even(round(sum(kwh), 6), 0) AS avg_kwh,
       round(round(sum(cars), 6)) AS avg_cars,
       round(round(sum(minutes) / nullif(sum(cars), 0), 6)) AS avg_occupancy_per_car,
       round_even(round(sum(kwh) / nullif(sum(cars), 0), 6), 0) AS avg_kwh_per_car,
       charging_station_id, coordinate_nord AS latitude, coordinate_east AS longitude
FROM means
LEFT JOIN dim_station_locations USING (charging_station_id)
GROUP BY charging_station_id, latitude, longitude
