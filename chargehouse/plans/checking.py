"""Data quality and profiling plans for the lake and the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chargehouse.lake import tables as lake_tables
from chargehouse.lake.reader import Lake
from chargehouse.lake.tables import COUNTER_SITES, POWER_PLANTS, STATUS_LOG, ZIP_CODES
from chargehouse.operators.frames import prepend_literal_columns, union_all
from chargehouse.operators.screening import filter_accepted, count_reject_reasons
from chargehouse.plans.workspace import Workspace, open_lake_mart
from chargehouse.quality import lake_checks, profiles, warehouse_checks
from chargehouse.quality.constraints import count_violations
from chargehouse.reports.extracts import status_preview
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.table import Table
from chargehouse.warehouse import dimensions, facts, legacy, tables
from chargehouse.warehouse.build import build_tables

NATURAL_KEYS = {
    lake_tables.EVSE_REGISTER: "evse_id",
    lake_tables.STATION_LOCATIONS: "charging_station_id",
    ZIP_CODES: "postleitzahl",
    COUNTER_SITES: "nr",
    POWER_PLANTS: "xtf_id",
}
# Maps each table validated by `check_constraints` to the plan that builds it.
CONSTRAINED_TABLES = {
    tables.POSTAL_CODES: "postal_codes_backfill",
    tables.CARS: "fact_electric_cars",
    tables.COUNTERS_WITH_COORDINATES: "dim_measuring_points",
    tables.TRAFFIC: "fact_traffic",
    tables.PLANTS: "fact_plants",
}


def check_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fact rows with implausibly high energy or car counts."""
    return warehouse_checks.extreme_days(open_lake_mart(spark, data_dir).daily_fact)


def check_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the five usage reports with the grand totals of the daily fact table."""
    mart = open_lake_mart(spark, data_dir)
    return warehouse_checks.usage_totals(mart.daily_fact, mart.evses, mart.locations)


def check_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile national capacity, production and charging totals with the energy reports."""
    mart = open_lake_mart(spark, data_dir)
    return warehouse_checks.energy_totals(mart.daily_fact, mart.evses, mart.plants)


def legacy_totals_by_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each canton's totals with the inflated totals published previously."""
    mart = open_lake_mart(spark, data_dir)
    return legacy.compare_canton_totals(
        mart.fact_with_legacy_cars, mart.evses, mart.postal_pairs
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake rows that a warehouse build would quarantine, by table and reason."""
    mart = open_lake_mart(spark, data_dir)
    read = mart.lake.read
    validated_dfs = {
        tables.EVSES: dimensions.evses(mart.evse_register, mart.postal_pairs),
        tables.LOCATIONS: dimensions.locations(read(lake_tables.STATION_LOCATIONS)),
        tables.COUNTERS: dimensions.counters(read(COUNTER_SITES)),
        tables.PLANTS: facts.plants(read(POWER_PLANTS)),
    }
    return union_all(
        prepend_literal_columns(count_reject_reasons(df), table_name=table.name)
        for table, df in validated_dfs.items()
    )


def check_production_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that stored plants have an estimate if and only if renewable; write any violations."""
    warehouse = Workspace(spark, output_dir).warehouse
    if not warehouse.exists(tables.PLANTS):
        build_tables(
            Lake(spark, data_dir), warehouse, [tables.POSTAL_CODES, tables.PLANTS]
        )
    plants = warehouse.read(tables.PLANTS)
    violations = warehouse_checks.production_violations(plants)
    warehouse.write(warehouse_checks.PRODUCTION_VIOLATIONS, violations)
    return warehouse_checks.production_summary(plants)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary key, not-null and foreign key violations a warehouse build would store."""
    mart = open_lake_mart(spark, data_dir)
    power_plants = mart.lake.read(POWER_PLANTS)
    postal_directory = dimensions.build_postal_codes(mart.lake.read(ZIP_CODES))
    postal_codes = checkpoint(
        dimensions.backfill_postal_codes(postal_directory, power_plants)
    )
    plants = facts.with_postal_key(
        filter_accepted(facts.plants(power_plants)), postal_codes
    )
    table_dfs = {
        tables.CANTONS: dimensions.build_cantons(spark),
        tables.SUB_CATEGORIES: dimensions.build_sub_categories(spark),
        tables.POSTAL_CODES: postal_codes,
        tables.CARS: mart.cars,
        tables.COUNTERS: mart.counters,
        tables.COUNTERS_WITH_COORDINATES: mart.counters,
        tables.TRAFFIC: mart.traffic,
        tables.PLANTS: checkpoint(plants),
    }
    plan_names = {table.name: plan for table, plan in CONSTRAINED_TABLES.items()}
    return count_violations(list(CONSTRAINED_TABLES), table_dfs).replace(
        plan_names, subset=["table_name"]
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the lake, covering exact duplicates and conflicting rows."""
    lake = Lake(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiles.find_duplicate_keys(lake.read(table), key), table_name=table.name
        )
        for table, key in NATURAL_KEYS.items()
    )


def check_duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate status samples inflate occupied minutes per charging point and day."""
    return lake_checks.find_duplicate_samples(Lake(spark, data_dir).read(STATUS_LOG))


def check_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of the eight lake tables."""
    lake = Lake(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiles.profile_nulls(lake.read(table)), table_name=table.name
        )
        for table in lake_tables.ALL_TABLES
    )


def check_register_against_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charging points that appear in only one of the status log and the register."""
    mart = open_lake_mart(spark, data_dir)
    return lake_checks.reconcile_register_with_log(mart.status_log, mart.evse_register)


def check_sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 minutes between a charging point's status samples."""
    return lake_checks.find_sampling_gaps(Lake(spark, data_dir).read(STATUS_LOG))


def plants_without_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake plants whose postal code or category has no matching warehouse key."""
    mart = open_lake_mart(spark, data_dir)
    return lake_checks.find_unmatched_plants(
        mart.lake.read(POWER_PLANTS), mart.postal_pairs
    )


def evse_postal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join register rows to all matching postal keys, showing which have an ambiguous canton."""
    mart = open_lake_mart(spark, data_dir)
    postal_directory = dimensions.build_postal_codes(mart.lake.read(ZIP_CODES))
    return lake_checks.match_evse_postal_codes(mart.evse_register, postal_directory)


def historic_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plants that began operating in 1920 or earlier."""
    return lake_checks.find_historic_plants(Lake(spark, data_dir).read(POWER_PLANTS))


def lake_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for counter attributes and the status log's statuses and operators."""
    location_cols = ["street", "canton", "measuring_point"]
    columns_by_table = {
        COUNTER_SITES: [
            *location_cols,
            "site_status",
            "number_of_lanes",
            "type_measuring_point",
        ],
        STATUS_LOG: ["evse_status", "operator_id"],
    }
    return profiles.compute_value_counts(
        _read_lake_columns(spark, data_dir, columns_by_table)
    )


def lake_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact distinct counts with row counts to identify candidate keys in the lake."""
    category_cols = ["main_category", "sub_category"]
    columns_by_table = {
        POWER_PLANTS: ["xtf_id", "canton", "post_code", "municipality", *category_cols],
        COUNTER_SITES: ["nr", "canton", "measuring_point", "street"],
        STATUS_LOG: ["evse_id", "stamp"],
    }
    return union_all(
        prepend_literal_columns(profiles.count_distinct_values(df), table_name=name)
        for name, df in _read_lake_columns(spark, data_dir, columns_by_table).items()
    )


def sorted_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of the lake's year, category, road and canton columns."""
    columns_by_table = {
        POWER_PLANTS: ["beginning_of_operation", "main_category", "sub_category"],
        COUNTER_SITES: ["street", "canton"],
    }
    return profiles.list_distinct_values(
        _read_lake_columns(spark, data_dir, columns_by_table)
    )


def occupancy_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of daily cars, minutes and kWh across charging points."""
    daily_means = checkpoint(open_lake_mart(spark, data_dir).period_fact)
    return profiles.describe_measures(
        daily_means, "evse_id", ["daily_cars", "daily_occupancy", "daily_kwh"]
    )


def traffic_complete_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the traffic table without empty columns or incomplete rows; return a column summary."""
    traffic = Lake(spark, data_dir).read(lake_tables.TRAFFIC_COUNTS)
    null_profile = checkpoint(profiles.profile_nulls(traffic))
    complete_df = profiles.drop_empty_columns_and_incomplete_rows(traffic, null_profile)
    table = Table(
        "traffic_counts_complete", ", ".join(map(" ".join, complete_df.dtypes))
    )
    stored_df = Workspace(spark, output_dir).stored(table, complete_df)
    return null_profile.select(
        "column_name",
        col("column_name").isin(stored_df.columns).alias("kept"),
        (col("n_rows") - col("n_filled")).alias("n_nulls"),
        lit(stored_df.count()).cast("bigint").alias("rows_kept"),
    )


def status_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last rows of the status log, ordered by charging point and time."""
    return status_preview(Lake(spark, data_dir).read(STATUS_LOG))


def _read_lake_columns(
    spark: SparkSession, data_dir: str, wanted: Mapping[Table, Sequence[str]]
) -> dict[str, DataFrame]:
    lake = Lake(spark, data_dir)
    return {
        table.name: lake.read(table).select(*columns)
        for table, columns in wanted.items()
    }
