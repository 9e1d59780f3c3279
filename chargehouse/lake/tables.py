"""Schemas of the eight lake tables. They hold raw, uncleaned source data and declare no keys."""

from dataclasses import replace

from chargehouse.storage.table import WriteMode, Table

STATUS_LOG = Table(
    "status_log",
    """seq bigint, operator_id string, operator_name string, evse_id string, evse_status string,
    stamp string""",
    refresh=WriteMode.APPEND,
)
EVSE_REGISTER = Table(
    "evse_register",
    """evse_id string, charging_station_id string, operator_id string, operator_name string,
    city string, postal_code string, street string, power_kw double""",
)
STATION_LOCATIONS = Table(
    "station_locations", "charging_station_id string, longitude double, latitude double"
)
ZIP_CODES = Table("zip_codes", "postleitzahl int, kanton string")
ELECTRIC_CARS = Table(
    "electric_cars",
    """row_index bigint, canton string, vehicle_group string, year_of_first_registration string,
    fuel string, count_2021 int""",
)
COUNTER_SITES = Table(
    "counter_sites",
    """nr bigint, status_bgdi int, measuring_point string, canton string, street string,
    coordinate_east int, coordinate_nord int, site_status string, type_measuring_point string,
    number_of_lanes int""",
)
_MONTH_COLUMNS_DDL = ", ".join(f"month_{month:02d} int" for month in range(1, 13))
TRAFFIC_COUNTS = Table(
    "traffic_counts",
    f"""row_index bigint, nr_measuring_point bigint, point_name string, canton string, road string,
    measure_name string, {_MONTH_COLUMNS_DDL}, annual_average int, remark string""",
)
POWER_PLANTS = Table(
    "power_plants",
    """xtf_id bigint, post_code int, municipality string, canton string, beginning_of_operation int,
    main_category string, sub_category string, initial_power double, total_power double""",
)

ALL_TABLES = (
    STATUS_LOG,
    EVSE_REGISTER,
    STATION_LOCATIONS,
    ZIP_CODES,
    ELECTRIC_CARS,
    COUNTER_SITES,
    TRAFFIC_COUNTS,
    POWER_PLANTS,
)

# Planning tables. Always delivered externally, and not required by loads or warehouse builds.
POSTAL_AREAS = Table(
    "postal_areas",
    """area_id bigint, postal_code int, locality string, longitude double, latitude double,
    population int""",
)
ROAD_POSTS = Table(
    "road_posts",
    """post_id bigint, road string, branch_id bigint, metre int, coordinate_east int,
    coordinate_nord int""",
)
EVSE_USAGE = Table(
    "evse_usage",
    "reading_id bigint, evse_id string, month date, service_minutes int, occupied_minutes int",
)


def with_load_metadata(table: Table) -> Table:
    """Extend the schema with `file_name` and, for the status log, the capture time and date."""
    time_columns = ", captured_at timestamp, date date" if table == STATUS_LOG else ""
    return replace(table, schema=f"file_name string, {table.schema}{time_columns}")
