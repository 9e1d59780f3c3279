"""Transformations that build the warehouse dimensions from lake tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chargehouse import codes
from chargehouse.functions.numbers import PADDED_DIGITS_PATTERN, parse_number
from chargehouse.operators.ordering import with_global_row_number
from chargehouse.operators.screening import validate_and_deduplicate, with_raw_record
from chargehouse.operators.skew import join_skewed
from chargehouse.warehouse import tables

# Counters of this type only feed live traffic displays and have no yearly figures.
ONLINE_ONLY = "nur Online"
IN_SERVICE = "in Betrieb"

_POSTAL_NATURAL_KEY = ["postal_code", "canton_abbreviation"]


def build_cantons(spark: SparkSession) -> DataFrame:
    rows = [
        (canton.abbreviation, canton.name, canton.region) for canton in codes.CANTONS
    ]
    return tables.CANTONS.of(spark, rows)


def build_main_categories(spark: SparkSession) -> DataFrame:
    return tables.MAIN_CATEGORIES.of(spark, codes.MAIN_CATEGORIES.items())


def build_sub_categories(spark: SparkSession) -> DataFrame:
    rows = [
        (category.id, category.name, category.main_id)
        for category in codes.SUB_CATEGORIES
    ]
    return tables.SUB_CATEGORIES.of(spark, rows)


def postal_pairs(zip_codes_df: DataFrame) -> DataFrame:
    """Return the distinct domestic (postal code, canton) pairs. A code can span two cantons."""
    domestic_df = zip_codes_df.filter(~col("kanton").isin(*codes.FOREIGN_AREAS))
    return (
        domestic_df.select("postleitzahl", "kanton")
        .dropna()
        .distinct()
        .toDF(*_POSTAL_NATURAL_KEY)
    )


def build_postal_codes(zip_codes_df: DataFrame) -> DataFrame:
    """Build the postal code dimension, with sequential surrogate keys in code and canton order."""
    return _with_postal_keys(postal_pairs(zip_codes_df), first_key=1, backfilled=False)


def backfill_postal_codes(
    existing_df: DataFrame, power_plants_df: DataFrame
) -> DataFrame:
    """Add postal codes found only in plants, with new surrogate keys. Existing keys never change."""
    plant_codes_df = (
        power_plants_df.select("post_code", "canton")
        .dropna()
        .distinct()
        .toDF(*_POSTAL_NATURAL_KEY)
    )
    missing_df = plant_codes_df.join(existing_df, "postal_code", "left_anti")
    max_key = existing_df.agg(F.max("id_postal_code")).first()[0] or 0
    return existing_df.unionByName(
        _with_postal_keys(missing_df, first_key=max_key + 1, backfilled=True)
    )


def parse_postal_code(postal_code: Column) -> Column:
    """Parse the register's free-text postal code as an integer; null for values like `CH-8000`."""
    return parse_number(postal_code, PADDED_DIGITS_PATTERN, "int")


def operators(register_df: DataFrame) -> DataFrame:
    """Return the distinct (ID, name) pairs. An operator has one row per spelling of its name."""
    name = col("operator_name").alias("name_operator")
    return register_df.select("operator_id", name).distinct()


def evses(register_df: DataFrame, postal_df: DataFrame) -> DataFrame:
    """Validate and deduplicate the register by EVSE, with integer kW and a resolved postal code.

    `postal_df` is the output of `build_postal_codes`, or of `postal_pairs` if no surrogate key is
    needed; its columns are joined to each EVSE. A code that spans two cantons resolves to the one
    that sorts last, to avoid double counting EVSEs.
    """
    if "backfilled" in postal_df.columns:
        postal_df = postal_df.filter(~col("backfilled")).drop("backfilled")
    attribute_cols = [name for name in postal_df.columns if name != "postal_code"]
    postal_lookup_df = postal_df.groupBy("postal_code").agg(
        *(F.max(c).alias(c) for c in attribute_cols)
    )
    typed_df = with_raw_record(register_df).withColumns(
        {
            "postal_code": parse_postal_code(col("postal_code")),
            "power": col("power_kw").try_cast("int"),
        }
    )
    joined_df = join_skewed(typed_df, postal_lookup_df, "postal_code", "left")
    evse_cols = [
        "evse_id",
        "charging_station_id",
        "operator_id",
        "city",
        "street",
        "power",
    ]
    validation_rules = {
        "no EVSE id": col("evse_id").isNotNull(),
        "unreadable postal code": col("postal_code").isNotNull(),
        "unknown postal code": col("canton_abbreviation").isNotNull(),
    }
    return validate_and_deduplicate(
        joined_df, "evse_id", evse_cols + postal_df.columns, validation_rules
    )


def locations(station_locations_df: DataFrame) -> DataFrame:
    """Validate and deduplicate locations by station. Valid coordinates are accepted worldwide."""
    renamed_df = with_raw_record(station_locations_df).withColumnsRenamed(
        {"longitude": "coordinate_east", "latitude": "coordinate_nord"}
    )
    validation_rules = {
        "no station id": col("charging_station_id").isNotNull(),
        "no valid longitude": col("coordinate_east").between(-180, 180),
        "no valid latitude": col("coordinate_nord").between(-90, 90),
    }
    return validate_and_deduplicate(
        renamed_df, "charging_station_id", tables.LOCATIONS.columns, validation_rules
    )


def counters(counter_sites_df: DataFrame, active_only: bool = False) -> DataFrame:
    """Validate and deduplicate traffic counters, keeping their attributes and LV95 coordinates.

    Online-only counters are excluded. `active_only` also excludes those that are not in service.
    """
    filtered_df = counter_sites_df.filter(
        ~col("type_measuring_point").eqNullSafe(ONLINE_ONLY)
    )
    if active_only:
        filtered_df = filtered_df.filter(col("site_status") == IN_SERVICE)
    renamed_df = with_raw_record(filtered_df).withColumnsRenamed(
        {
            "nr": "nr_measuring_point",
            "measuring_point": "point_name",
            "site_status": "status",
            "type_measuring_point": "type_point",
            "street": "road",
            "canton": "canton_abbreviation",
        }
    )
    columns = [*tables.COUNTERS.columns, "coordinate_east", "coordinate_nord"]
    validation_rules = {"no counter number": col("nr_measuring_point").isNotNull()}
    return validate_and_deduplicate(
        renamed_df, "nr_measuring_point", columns, validation_rules
    )


def build_counter_coordinates(valid_counters_df: DataFrame) -> DataFrame:
    """Return the counters' coordinates with a sequential surrogate key `nr`."""
    coordinates_df = valid_counters_df.select(
        "nr_measuring_point", "coordinate_east", "coordinate_nord"
    )
    return with_global_row_number(coordinates_df, "nr", ["nr_measuring_point"])


def _with_postal_keys(
    pairs_df: DataFrame, first_key: int, backfilled: bool
) -> DataFrame:
    keyed_df = with_global_row_number(
        pairs_df, "id_postal_code", _POSTAL_NATURAL_KEY, start=first_key
    )
    return keyed_df.select(
        "id_postal_code", *_POSTAL_NATURAL_KEY, lit(backfilled).alias("backfilled")
    )
