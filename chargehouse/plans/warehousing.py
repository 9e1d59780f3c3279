"""Plans that build, refresh, publish and export warehouse tables."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chargehouse.columns import CANTON
from chargehouse.lake import loads
from chargehouse.lake.reader import Lake
from chargehouse.lake.tables import EVSE_REGISTER, POWER_PLANTS, STATUS_LOG, ZIP_CODES
from chargehouse.operators.changes import compare_snapshots
from chargehouse.operators.frames import prepend_literal_columns, count_rows_per_frame
from chargehouse.plans.workspace import Workspace, open_lake_mart
from chargehouse.quality.warehouse_checks import daily_control_totals
from chargehouse.reports import extracts, usage, views
from chargehouse.sources.landing import open_landing
from chargehouse.storage.catalog import quote_qualified_name
from chargehouse.storage.database import Database, default_database
from chargehouse.storage.scratch import checkpoint, new_scratch_path
from chargehouse.storage.store import TableStore
from chargehouse.storage.table import Table
from chargehouse.warehouse import build, dimensions, incremental, legacy, tables
from chargehouse.warehouse.marts import StoredMart


def dim_regions_cantons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 26 cantons with their regions, and return them with postal code counts."""
    cantons = _build_warehouse_tables(spark, data_dir, output_dir, tables.CANTONS).read(
        tables.CANTONS
    )
    counts = (
        open_lake_mart(spark, data_dir)
        .postal_pairs.groupBy("canton_abbreviation")
        .count()
    )
    return _join_counts(cantons, counts, "n_postal_codes")


def dim_energy_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the electricity production categories, and return them with lake plant counts."""
    warehouse = _build_warehouse_tables(
        spark, data_dir, output_dir, tables.MAIN_CATEGORIES, tables.SUB_CATEGORIES
    )
    categories = (
        warehouse.read(tables.SUB_CATEGORIES)
        .join(warehouse.read(tables.MAIN_CATEGORIES), "id_main_category")
        .select(*tables.SUB_CATEGORIES.columns, "name_main_category")
    )
    plants = Lake(spark, data_dir).read(POWER_PLANTS)
    counts = plants.groupBy(col("sub_category").alias("name_sub_category")).count()
    return _join_counts(categories, counts, "n_plant_rows")


def dim_postal_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the directory's domestic (postal code, canton) pairs with sequential surrogate keys."""
    postal_directory = dimensions.build_postal_codes(
        Lake(spark, data_dir).read(ZIP_CODES)
    )
    return (
        Workspace(spark, output_dir)
        .stored(tables.POSTAL_CODES, postal_directory)
        .drop("backfilled")
    )


def postal_codes_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored postal dimension with postal codes found only in the plant data."""
    workspace = Workspace(spark, output_dir)
    if not workspace.warehouse.exists(tables.POSTAL_CODES):
        dim_postal_codes(spark, data_dir, workspace.root)
    existing_df = workspace.warehouse.read(tables.POSTAL_CODES)
    merged_df = dimensions.backfill_postal_codes(
        existing_df, Lake(spark, data_dir).read(POWER_PLANTS)
    )
    return workspace.stored(tables.POSTAL_CODES, merged_df)


def dim_operators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the charging operators listed in the register."""
    return _build_warehouse_tables(spark, data_dir, output_dir, tables.OPERATORS).read(
        tables.OPERATORS
    )


def dim_evses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per charging point, with its postal code resolved to a surrogate key."""
    lake = Lake(spark, data_dir)
    evses = dimensions.evses(
        lake.read(EVSE_REGISTER), dimensions.build_postal_codes(lake.read(ZIP_CODES))
    )
    return Workspace(spark, output_dir).stored(tables.EVSES, evses)


def dim_station_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one location per station."""
    return _build_warehouse_tables(spark, data_dir, output_dir, tables.LOCATIONS).read(
        tables.LOCATIONS
    )


def dim_measuring_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the traffic counters' attributes and coordinates, and return them joined."""
    counter_tables = (tables.COUNTERS, tables.COUNTER_COORDINATES)
    return StoredMart(
        _build_warehouse_tables(spark, data_dir, output_dir, *counter_tables)
    ).counters


def fact_electric_cars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write electric car counts per canton, excluding subtotals."""
    return _build_warehouse_tables(spark, data_dir, output_dir, tables.CARS).read(
        tables.CARS
    )


def fact_plants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the power plants with keys and monthly production, and the load's row counts."""
    root = Workspace(spark, output_dir).root
    postal_codes_backfill(spark, data_dir, root)
    warehouse = _build_warehouse_tables(spark, data_dir, root, tables.PLANTS)
    stages = {
        "offered": Lake(spark, data_dir).read(POWER_PLANTS),
        "rejected": warehouse.read_rejected(tables.PLANTS),
        "stored": warehouse.read(tables.PLANTS),
    }
    warehouse.write(tables.PLANT_LOAD_COUNTS, count_rows_per_frame(stages, "stage"))
    return stages["stored"]


def fact_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write annual traffic averages, excluding counters known to have no location."""
    return _build_warehouse_tables(spark, data_dir, output_dir, tables.TRAFFIC).read(
        tables.TRAFFIC
    )


def fact_occupancy_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sessions, occupied minutes and kWh per charging point and day."""
    daily_fact = open_lake_mart(spark, data_dir).daily_fact
    return Workspace(spark, output_dir).stored(tables.DAILY_FACT, daily_fact)


def fact_occupancy_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each charging point's mean daily sessions, minutes and kWh over 28 days."""
    return _build_warehouse_tables(
        spark, data_dir, output_dir, tables.PERIOD_FACT
    ).read(tables.PERIOD_FACT)


def fact_occupancy_day_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the daily fact table with its two legacy bugs, to reconcile earlier figures."""
    return legacy.apply_legacy_duplication(
        open_lake_mart(spark, data_dir).fact_with_legacy_cars
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume a full warehouse build with validation, and return row counts per table."""
    return build.build_warehouse(
        Lake(spark, data_dir), Workspace(spark, output_dir).warehouse
    )


def publish_report_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the nine dashboard views over stored tables, and return the size of each."""
    views.publish_views(
        _build_warehouse_tables(spark, data_dir, output_dir, *views.BASE_TABLES)
    )
    return views.get_view_sizes(spark)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed polls and a new register; return dashboard snapshots from before and after.

    The first run builds the tables and publishes the views. A second session acts as the dashboard.
    """
    workspace = Workspace(spark, output_dir)
    lake = Lake(spark, workspace.lake.root, data_dir)
    warehouse = workspace.warehouse
    missing_tables = {
        table for table in views.BASE_TABLES if not warehouse.exists(table)
    }
    build.build_tables(lake, warehouse, missing_tables - {tables.DAILY_FACT})
    if tables.DAILY_FACT in missing_tables:
        incremental.refresh_daily_fact(lake, warehouse)
    views.publish_views(warehouse)

    dashboard_session = spark.newSession()
    query = f"SELECT * FROM {quote_qualified_name(spark.catalog.currentDatabase(), views.CANTON_TOTALS)}"

    def write_snapshot(stage: str) -> str:
        totals = dashboard_session.sql(query)
        path = new_scratch_path(spark, "reading")
        reordered_df = totals.select(CANTON, *totals.drop(CANTON).columns)
        prepend_literal_columns(reordered_df, stage=stage).write.parquet(path)
        return path

    before_path = write_snapshot("before")
    loads.load(
        open_landing(spark, data_dir), workspace.lake, ["status", "evse", "locations"]
    )
    incremental.refresh_warehouse(lake, warehouse)
    return spark.read.parquet(before_path, write_snapshot("after"))


def files_to_canton_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run end to end from landed files through lake and warehouse to charger usage per canton."""
    workspace = Workspace(spark, output_dir)
    loads.load(
        open_landing(spark, data_dir), workspace.lake, ["status", "evse", "postal"]
    )
    lake = Lake(spark, workspace.lake.root)
    workspace.warehouse.write(
        tables.POSTAL_CODES, dimensions.build_postal_codes(lake.read(ZIP_CODES))
    )
    build.build_tables(lake, workspace.warehouse, [tables.EVSES, tables.DAILY_FACT])
    mart = StoredMart(workspace.warehouse)
    return usage.compute_canton_totals(mart.daily_fact, mart.evses)


def occupancy_day_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly landed polls into the stored daily fact table, and return a row-level diff."""
    workspace = Workspace(spark, output_dir)
    lake = Lake(spark, workspace.lake.root, delivered_root=data_dir)
    if not workspace.warehouse.exists(tables.DAILY_FACT):
        incremental.refresh_daily_fact(lake, workspace.warehouse)
    before_df = workspace.warehouse.read(tables.DAILY_FACT)
    loads.load(open_landing(spark, data_dir), workspace.lake, ["status"])
    incremental.refresh_daily_fact(lake, workspace.warehouse)
    after_df = workspace.warehouse.read(tables.DAILY_FACT)
    return compare_snapshots(
        before_df, after_df, tables.DAILY_FACT.key, incremental.COUNT_COLS
    )


def register_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed register snapshot into the EVSE dimension, and return the changes."""
    lake = Lake(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    if not workspace.warehouse.exists(tables.POSTAL_CODES):
        dim_postal_codes(spark, data_dir, workspace.root)
    if not workspace.warehouse.exists(tables.EVSES):
        build.build_tables(lake, workspace.warehouse, [tables.EVSES])
    loads.load(open_landing(spark, data_dir), workspace.lake, ["evse"])
    register_snapshot = Lake(spark, workspace.lake.root).read(EVSE_REGISTER)
    return incremental.upsert_register(register_snapshot, workspace.warehouse)


def export_sorted_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full status log as sorted CSV files, and read it back."""
    exports = Workspace(spark, output_dir).exports
    extracts.export_sorted_status(Lake(spark, data_dir).read(STATUS_LOG), exports)
    return exports.read(extracts.SORTED_STATUS)


def export_usage_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cars and minutes per charging point as four CSV datasets, and read them back."""
    exports = Workspace(spark, output_dir).exports
    extracts.export_usage(Lake(spark, data_dir).read(STATUS_LOG), exports)
    return extracts.exported_usage(exports)


def export_energy_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export daily and per-period usage, power and kWh as two CSV datasets, and read them back."""
    mart = open_lake_mart(spark, data_dir)
    exports = Workspace(spark, output_dir).exports
    extracts.export_energy(mart.status_log, mart.evse_register, exports)
    return extracts.exported_energy(exports)


def publish_facts_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the daily fact table to a database, and return control totals of the rows read back."""
    with nullcontext(database) if database else default_database(spark) as target:
        target.replace_dates(
            tables.DAILY_FACT, open_lake_mart(spark, data_dir).daily_fact
        )
        return checkpoint(daily_control_totals(target.read(tables.DAILY_FACT)))


def _build_warehouse_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, *wanted: Table
) -> TableStore:
    warehouse = Workspace(spark, output_dir).warehouse
    build.build_tables(Lake(spark, data_dir), warehouse, wanted)
    return warehouse


def _join_counts(seed: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    joined_df = seed.join(counts, counts.columns[0], "left")
    return joined_df.select(*seed.columns, coalesce("count", lit(0)).alias(name))
