SELECT * FROM road_coverage WHERE charging_stations_2_to_5km <> 0
