SELECT sum_occupancy, sum_kwh, sum_cars, avg_occupancy_per_car, avg_kwh_per_car, region_name
FROM usage_totals
WHERE level = 'region'
