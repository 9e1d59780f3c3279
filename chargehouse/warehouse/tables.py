"""Warehouse table definitions: the 14-table snowflake schema and auxiliary job tables."""

from dataclasses import replace

from chargehouse.storage.table import WriteMode, Table

CANTONS = Table(
    "regions_and_cantons",
    "canton_abbreviation string, canton_name string, region_name string",
    key=("canton_abbreviation",),
)
MAIN_CATEGORIES = Table(
    "main_categories_electricity_production",
    "id_main_category int, name_main_category string",
    key=("id_main_category",),
)
SUB_CATEGORIES = Table(
    "sub_categories_electricity_production",
    "id_sub_category int, name_sub_category string, id_main_category int",
    key=("id_sub_category",),
    parents=(MAIN_CATEGORIES,),
)
POSTAL_CODES = Table(
    "postal_codes",
    "id_postal_code bigint, postal_code int, canton_abbreviation string, backfilled boolean",
    key=("id_postal_code",),
    optional=("backfilled",),
    parents=(CANTONS,),
)
OPERATORS = Table(
    "operators",
    "operator_id string, name_operator string",
    key=("operator_id", "name_operator"),
)
LOCATIONS = Table(
    "charging_stations_location",
    "charging_station_id string, coordinate_east double, coordinate_nord double",
    key=("charging_station_id",),
)
EVSES = Table(
    "charging_stations_static",
    """evse_id string, charging_station_id string, operator_id string, city string, street string,
    power int, id_postal_code bigint""",
    key=("evse_id",),
    optional=("city", "street", "power"),
    parents=(POSTAL_CODES,),
)
CARS = Table(
    "electric_cars_21",
    """id bigint, vehicle_group string, year_of_first_registration string, fuel string,
    count_2021 int, canton_abbreviation string""",
    key=("id",),
    parents=(CANTONS,),
)
PLANTS = Table(
    "electricity_production_plants",
    """xtf_id bigint, id_postal_code bigint, municipality string, canton_abbreviation string,
    id_sub_category int, total_power double, avg_monthly_production_kwh double""",
    key=("xtf_id",),
    optional=("avg_monthly_production_kwh",),
    parents=(CANTONS, POSTAL_CODES, SUB_CATEGORIES),
)
COUNTERS = Table(
    "measuring_points",
    """nr_measuring_point bigint, point_name string, status string, type_point string, road string,
    canton_abbreviation string""",
    key=("nr_measuring_point",),
    parents=(CANTONS,),
)
COUNTER_COORDINATES = Table(
    "measuring_points_coordinates",
    "nr bigint, nr_measuring_point bigint, coordinate_east int, coordinate_nord int",
    key=("nr",),
    parents=(COUNTERS,),
)
TRAFFIC = Table(
    "traffic_measurement_21",
    "nr bigint, nr_measuring_point bigint, annual_average int",
    key=("nr",),
    optional=("annual_average",),
    parents=(COUNTERS,),
)
DAILY_FACT = Table(
    "charging_stations_occupancy_day",
    "evse_id string, date date, day_cars bigint, day_occupancy bigint, day_kwh double",
    key=("evse_id", "date"),
    optional=("day_kwh",),
    refresh=WriteMode.REPLACE_DATES,
)
PERIOD_FACT = Table(
    "charging_stations_occupancy",
    "evse_id string, daily_cars double, daily_occupancy double, daily_kwh double",
    key=("evse_id",),
)

# Listed in dependency order: parent tables precede the tables that reference them.
ALL_TABLES = (
    CANTONS,
    MAIN_CATEGORIES,
    SUB_CATEGORIES,
    POSTAL_CODES,
    OPERATORS,
    LOCATIONS,
    EVSES,
    CARS,
    PLANTS,
    COUNTERS,
    COUNTER_COORDINATES,
    TRAFFIC,
    DAILY_FACT,
    PERIOD_FACT,
)

# Denormalized schema combining the traffic counters with their coordinates.
COUNTERS_WITH_COORDINATES = replace(
    COUNTERS, schema=f"{COUNTERS.schema}, coordinate_east int, coordinate_nord int"
)

PLANT_LOAD_COUNTS = Table(
    "electricity_production_plants_counts", "stage string, row_count bigint"
)
EVSE_CHANGES = Table(
    "charging_stations_static_changes", f"{EVSES.schema}, merge_action string"
)
DAY_SUMMARIES = Table(
    "status_day_summaries",
    """evse_id string, date date, n_occupied bigint, runs bigint, opens_occupied boolean,
    closes_occupied boolean""",
    key=("evse_id", "date"),
    refresh=WriteMode.REPLACE_DATES,
)
