SELECT 'daily_average_charging_stations_occupancy' AS view_name, count(*) AS row_count,
       8 AS column_count
    FROM station_daily_averages
UNION ALL SELECT 'sum_charging_stations_occupancy', count(*), 8 FROM station_totals
UNION ALL SELECT 'daily_sum_charging_stations_occupancy', count(*), 9 FROM station_daily_totals
UNION ALL SELECT 'canton_sum_charging_stations_occupancy', count(*), 6 FROM canton_totals
UNION ALL SELECT 'region_sum_charging_stations_occupancy', count(*), 6 FROM region_totals
UNION ALL SELECT 'regions_renewable_energy_sources_kw_capacity', count(*), 4 FROM region_capacity
UNION ALL SELECT 'cantons_renewable_charging_shares', count(*), 4 FROM canton_charging_shares
UNION ALL SELECT 'regions_renewable_charging_shares', count(*), 4 FROM region_charging_shares
UNION ALL SELECT 'cantons_used_renewable_power', count(*), 5 FROM fleet_need_shares
