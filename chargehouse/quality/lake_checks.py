"""Checks that measure how data quality issues in the lake affect the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when, xxhash64

from chargehouse.functions.lookups import sub_category_id
from chargehouse.functions.numbers import without_nan
from chargehouse.operators.frames import sum_columns
from chargehouse.operators.periods import MAX_GAP_SECONDS, find_gaps
from chargehouse.operators.samples import (
    is_occupied,
    count_samples,
    filter_valid_samples,
    with_sample_time,
)
from chargehouse.operators.skew import join_skewed
from chargehouse.warehouse.dimensions import parse_postal_code

LAST_HISTORIC_YEAR = 1920


def find_duplicate_samples(status_log: DataFrame) -> DataFrame:
    """Count duplicate timestamps and the resulting overcounted minutes per EVSE and day."""
    # Different hashes imply different statuses, and numeric values avoid a sort-based aggregation.
    status_hash = xxhash64("evse_status")
    duplicates = (
        status_log.dropna(subset=["evse_id", "evse_status"])
        .groupBy("evse_id", "stamp")
        .agg(
            (count("*") - 1).alias("surplus_samples"),
            (F.min(status_hash) != F.max(status_hash)).alias("is_conflict"),
            greatest(count_if(is_occupied()) - 1, lit(0)).alias("surplus_minutes"),
        )
        .filter(col("surplus_samples") > 0)
    )
    return (
        with_sample_time(duplicates)
        .groupBy("evse_id", "date")
        .agg(
            count("*").alias("repeated_stamps"),
            *sum_columns("surplus_samples"),
            count_if("is_conflict").alias("conflicting_stamps"),
            *sum_columns("surplus_minutes"),
        )
    )


def reconcile_register_with_log(
    status_log: DataFrame, evse_register: DataFrame
) -> DataFrame:
    """Return EVSEs found only in the status log (`unregistered`) or the register (`silent`)."""
    sample_counts = count_samples(status_log).withColumnRenamed(
        "n_occupied", "lost_minutes"
    )
    register_counts = (
        evse_register.dropna(subset=["evse_id"])
        .groupBy("evse_id")
        .agg(count("*").alias("n_register_rows"))
    )
    finding = when(col("n_register_rows").isNull(), "unregistered").when(
        col("n_samples").isNull(), "silent"
    )
    return (
        sample_counts.join(register_counts, "evse_id", "full")
        .select(
            "evse_id",
            finding.alias("finding"),
            "n_samples",
            "lost_minutes",
            "n_register_rows",
        )
        .dropna(subset=["finding"])
        .fillna(0)
    )


def find_sampling_gaps(
    status_log: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps in each EVSE's samples. These minutes are missing from the fact tables."""
    return find_gaps(filter_valid_samples(status_log), max_gap_seconds)


def find_unmatched_plants(
    power_plants: DataFrame, postal_pairs: DataFrame
) -> DataFrame:
    """Return plant rows whose postal code is not in the directory or whose category has no key."""
    postal_lookup = postal_pairs.groupBy(col("postal_code").alias("post_code")).count()
    flagged_df = join_skewed(power_plants, postal_lookup, "post_code", "left").select(
        "xtf_id",
        "post_code",
        "canton",
        "sub_category",
        col("count").isNull().alias("unknown_postal_code"),
        sub_category_id(col("sub_category")).isNull().alias("unknown_category"),
    )
    return flagged_df.filter(col("unknown_postal_code") | col("unknown_category"))


def match_evse_postal_codes(
    evse_register: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Join each register row to every canton matching its postal code, with the canton count."""
    canton_counts = postal_codes.groupBy("postal_code").agg(
        count("*").alias("n_cantons")
    )
    evse_postal_codes = evse_register.dropna(subset=["evse_id"]).select(
        "evse_id", parse_postal_code(col("postal_code")).alias("postal_code")
    )
    matches = join_skewed(
        evse_postal_codes,
        postal_codes.join(canton_counts, "postal_code"),
        "postal_code",
    )
    return matches.select(
        *evse_postal_codes.columns, "id_postal_code", "canton_abbreviation", "n_cantons"
    )


def find_historic_plants(
    power_plants: DataFrame, cutoff_year: int = LAST_HISTORIC_YEAR
) -> DataFrame:
    """Return plants with a suspiciously early start year (`cutoff_year` or earlier) for review."""
    power_cols = {
        name: without_nan(col(name)) for name in ("initial_power", "total_power")
    }
    return power_plants.filter(
        col("beginning_of_operation") <= cutoff_year
    ).withColumns(power_cols)
