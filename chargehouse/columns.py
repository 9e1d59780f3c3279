"""Warehouse column names commonly used as join or grouping keys in reports."""

CANTON = "canton_abbreviation"
COUNTER_ID = "nr_measuring_point"
STATION_ID = "charging_station_id"
# Degrees for stations, LV95 metres for counters.
COORDINATES = ["coordinate_east", "coordinate_nord"]
