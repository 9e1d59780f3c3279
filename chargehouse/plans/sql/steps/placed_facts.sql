-- Daily facts with their station, canton and region, where those are known.
SELECT fact_occupancy_day.*, charging_station_id, canton_abbreviation, region_name
FROM fact_occupancy_day
LEFT JOIN placed_evses USING (evse_id)
