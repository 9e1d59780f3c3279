"""Transformations that build the electric fleet, power plant and traffic facts from lake tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chargehouse.functions.energy import monthly_production_kwh
from chargehouse.functions.lookups import abbreviation_of, sub_category_id
from chargehouse.functions.numbers import finite
from chargehouse.operators.screening import validate_and_deduplicate, with_raw_record
from chargehouse.operators.skew import join_skewed

# Labels of the rows in the vehicle statistics that do not belong to a canton.
SUBTOTAL_LABELS = ("Switzerland", "Confederation")
# Counters with traffic figures that are known to have no location.
UNLOCATED_COUNTERS = (546, 642, 720, 796)


def cars(electric_cars_df: DataFrame) -> DataFrame:
    """Return the fleet counts without subtotal rows. Unrecognised canton names map to null."""
    canton = col("canton")
    return electric_cars_df.filter(
        canton.isNull() | ~canton.isin(*SUBTOTAL_LABELS)
    ).select(
        col("row_index").alias("id"),
        "vehicle_group",
        "year_of_first_registration",
        "fuel",
        "count_2021",
        abbreviation_of(canton).alias("canton_abbreviation"),
    )


def plants(power_plants_df: DataFrame) -> DataFrame:
    """Validate and deduplicate plants, and estimate the monthly production of renewable ones.

    Geothermal and coal plants have no warehouse category and are rejected. Plants with an unknown
    postal code are accepted, because the postal code dimension is backfilled from the plants.
    """
    normalized_df = with_raw_record(power_plants_df).withColumns(
        {
            "postal_code": col("post_code"),
            "canton_abbreviation": col("canton"),
            "id_sub_category": sub_category_id(col("sub_category")),
            "total_power": finite(col("total_power")),
        }
    )
    required_cols = {
        "xtf_id": "no plant id",
        "postal_code": "no postal code",
        "municipality": "no municipality",
        "canton_abbreviation": "no canton",
        "id_sub_category": "unknown sub-category",
        "total_power": "no finite power",
    }
    validation_rules = {
        reason: col(column).isNotNull() for column, reason in required_cols.items()
    }
    production_kwh = monthly_production_kwh(col("total_power"), col("id_sub_category"))
    validated_df = validate_and_deduplicate(
        normalized_df, "xtf_id", list(required_cols), validation_rules
    )
    return validated_df.withColumn("avg_monthly_production_kwh", production_kwh)


def with_postal_key(plants_df: DataFrame, postal_codes_df: DataFrame) -> DataFrame:
    """Add `id_postal_code`, the highest surrogate key for the row's `postal_code`."""
    key_lookup_df = postal_codes_df.groupBy("postal_code").agg(
        F.max("id_postal_code").alias("id_postal_code")
    )
    return join_skewed(plants_df, key_lookup_df, "postal_code", "left")


def traffic(
    traffic_counts_df: DataFrame,
    excluded_counters: Collection[int] = UNLOCATED_COUNTERS,
) -> DataFrame:
    """Return the annual average daily traffic counts, keyed by their load order."""
    counter_id = col("nr_measuring_point")
    filtered_df = traffic_counts_df.filter(
        counter_id.isNull() | ~counter_id.isin(*excluded_counters)
    )
    return filtered_df.select(
        col("row_index").alias("nr"), counter_id, "annual_average"
    )
