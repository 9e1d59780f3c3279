SELECT 'regions_and_cantons' AS table_name, count(*) AS row_count FROM dim_regions_cantons
UNION ALL SELECT 'main_categories_electricity_production', count(DISTINCT id_main_category)
    FROM dim_energy_categories
UNION ALL SELECT 'sub_categories_electricity_production', count(*) FROM dim_energy_categories
UNION ALL SELECT 'postal_codes', count(*) FROM postal_codes_backfill
UNION ALL SELECT 'operators', count(*) FROM dim_operators
UNION ALL SELECT 'charging_stations_static', count(*) FROM dim_evses
UNION ALL SELECT 'charging_stations_location', count(*) FROM dim_station_locations
UNION ALL SELECT 'electric_cars_21', count(*) FROM fact_electric_cars
UNION ALL SELECT 'electricity_production_plants', count(*) FROM fact_plants
UNION ALL SELECT 'measuring_points', count(*) FROM dim_measuring_points
UNION ALL SELECT 'measuring_points_coordinates', count(*) FROM dim_measuring_points
UNION ALL SELECT 'traffic_measurement_21', count(*) FROM fact_traffic
UNION ALL SELECT 'charging_stations_occupancy_day', count(*) FROM fact_occupancy_day
UNION ALL SELECT 'charging_stations_occupancy', count(*) FROM fact_occupancy_period
