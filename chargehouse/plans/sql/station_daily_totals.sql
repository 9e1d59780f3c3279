SELECT date, sum_occupancy, sum_kwh, sum_cars, avg_occupancy_per_car, avg_kwh_per_car,
       charging_station_id, coordinate_nord AS latitude, coordinate_east AS longitude
FROM usage_totals
LEFT JOIN dim_station_locations USING (charging_station_id)
WHERE level = 'station day'
