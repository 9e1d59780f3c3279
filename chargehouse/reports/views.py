"""The nine dashboard reports as named SQL views over the warehouse tables.

The catalog stores views as SQL text, so the reports in `usage` and `energy` are also defined in
`view_sql/`. Tests check that both implementations return the same results.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chargehouse.codes import CAPACITY_FACTORS
from chargehouse.concurrency import run_concurrently
from chargehouse.operators.frames import prepend_literal_columns, union_all
from chargehouse.reports import usage
from chargehouse.storage import catalog
from chargehouse.storage.store import MissingTableError, TableStore
from chargehouse.warehouse import tables

STATION_AVERAGES = "daily_average_charging_stations_occupancy"
STATION_TOTALS = "sum_charging_stations_occupancy"
STATION_DAYS = "daily_sum_charging_stations_occupancy"
CANTON_TOTALS = "canton_sum_charging_stations_occupancy"
REGION_TOTALS = "region_sum_charging_stations_occupancy"
REGION_CAPACITY = "regions_renewable_energy_sources_kw_capacity"
CANTON_SHARES = "cantons_renewable_charging_shares"
REGION_SHARES = "regions_renewable_charging_shares"
FLEET_SHARES = "cantons_used_renewable_power"

VIEWS = (
    STATION_AVERAGES,
    STATION_TOTALS,
    STATION_DAYS,
    CANTON_TOTALS,
    REGION_TOTALS,
    REGION_CAPACITY,
    CANTON_SHARES,
    REGION_SHARES,
    FLEET_SHARES,
)
# The warehouse tables that the views read.
BASE_TABLES = (
    tables.CANTONS,
    tables.POSTAL_CODES,
    tables.EVSES,
    tables.LOCATIONS,
    tables.CARS,
    tables.PLANTS,
    tables.DAILY_FACT,
)

_EVSE_TOTALS = "evse_occupancy_totals"
_VIEW_SQL_DIR = Path(__file__).with_name("view_sql")


def build_usage_reports(
    fact: DataFrame, evses: DataFrame, locations: DataFrame
) -> dict[str, DataFrame]:
    """Return the five usage reports, keyed by view name."""
    return {
        STATION_AVERAGES: usage.station_daily_averages(fact, evses, locations),
        STATION_TOTALS: usage.station_totals(fact, evses, locations),
        STATION_DAYS: usage.station_daily_totals(fact, evses, locations),
        CANTON_TOTALS: usage.compute_canton_totals(fact, evses),
        REGION_TOTALS: usage.compute_region_totals(fact, evses),
    }


def publish_views(warehouse: TableStore, database: str | None = None) -> None:
    """Register the base tables and create the nine views in `database` (default: the current one).

    The views are not materialized, so they reflect later writes to the tables. Any session sharing
    the catalog can query them; access from other processes requires a metastore-backed catalog.
    """
    spark = warehouse.spark
    database = database or spark.catalog.currentDatabase()
    for table in BASE_TABLES:
        if not warehouse.exists(table):
            raise MissingTableError(
                f"There is no table {table.name} in {warehouse.root}."
            )
    run_concurrently(
        spark,
        lambda t: catalog.register_table(warehouse.editions(t), t, database),
        BASE_TABLES,
    )

    renewable_ids = ", ".join(map(str, CAPACITY_FACTORS))
    for name in (_EVSE_TOTALS, *VIEWS):
        template = (_VIEW_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        query = template.format(
            database=catalog.quote_qualified_name(database), renewables=renewable_ids
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {catalog.quote_qualified_name(database, name)} AS {query}"
        )


def get_view_sizes(spark: SparkSession) -> DataFrame:
    """Return the row and column counts of each dashboard view in the current database."""

    def get_view_size(name: str) -> DataFrame:
        view = spark.sql(f"SELECT * FROM {name}")
        row_count_df = prepend_literal_columns(
            view.agg(count("*").alias("row_count")), view_name=name
        )
        return row_count_df.withColumn("column_count", lit(len(view.columns)))

    return union_all(run_concurrently(spark, get_view_size, VIEWS))
