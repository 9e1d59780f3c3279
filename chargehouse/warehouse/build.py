"""Build the warehouse from the lake."""

import logging
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargehouse.concurrency import run_concurrently
from chargehouse.lake import tables as lake_tables
from chargehouse.lake.reader import Lake
from chargehouse.operators.frames import count_rows_per_frame
from chargehouse.operators.screening import filter_accepted
from chargehouse.quality.constraints import VIOLATIONS, count_violations
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.store import TableStore
from chargehouse.storage.table import Table
from chargehouse.warehouse import dimensions, facts, occupancy, tables

logger = logging.getLogger(__name__)


def build_warehouse(
    lake: Lake, warehouse: TableStore, rebuild: bool = False
) -> DataFrame:
    """Write all fourteen tables and `constraint_violations`, and return each table's row count.

    Every table is labelled with the fingerprint of the lake that it was built from. Tables that
    already have the current label are skipped, so rerunning resumes an interrupted build. Pass
    `rebuild` to force a full rebuild, for example after a code change.
    """
    lake.validate()
    label = lake.fingerprint()
    pending_tables = [
        table
        for table in tables.ALL_TABLES
        if rebuild or not warehouse.has_label(table, label)
    ]
    build_tables(lake, warehouse, pending_tables, label)
    warehouse.repoint(set(tables.ALL_TABLES) - set(pending_tables))

    table_dfs = dict(
        zip(
            tables.ALL_TABLES,
            run_concurrently(lake.spark, warehouse.read, tables.ALL_TABLES),
            strict=True,
        )
    )
    if pending_tables or not warehouse.has_label(VIOLATIONS, label):
        violations_df = count_violations(tables.ALL_TABLES, table_dfs)
        warehouse.write(VIOLATIONS, violations_df.hint("rebalance"), label)
    _log_violations(warehouse)
    return count_rows_per_frame(
        {table.name: df for table, df in table_dfs.items()}, "table_name"
    )


def build_tables(
    lake: Lake, warehouse: TableStore, target_tables: Collection[Table], label: str = ""
) -> None:
    """Overwrite `target_tables` concurrently, in dependency order.

    Parent tables that are not in `target_tables` must already exist.
    """
    builder = _TableBuilder(lake, warehouse, target_tables)

    def write_table(table: Table) -> None:
        warehouse.write(table, builder.rows(table), label, whole=True)
        logger.info("Wrote %s.", table.name)

    ordered_tables = [table for table in tables.ALL_TABLES if table in target_tables]
    run_concurrently(lake.spark, write_table, ordered_tables, after=_get_dependencies)


def _get_dependencies(table: Table) -> tuple[Table, ...]:
    """Return the tables that must be built before `table`, normally its parents.

    The period fact runs after the daily fact so that it can reuse the checkpointed daily usage.
    """
    return (tables.DAILY_FACT,) if table == tables.PERIOD_FACT else table.parents


def _log_violations(warehouse: TableStore) -> None:
    for violation in warehouse.read(VIOLATIONS).filter(col("violations") > 0).collect():
        logger.warning("%s breaks the %s rule on %s in %d rows.", *violation)


class _TableBuilder:
    """Builds each table's DataFrame, reusing intermediate results that target tables share."""

    def __init__(
        self, lake: Lake, warehouse: TableStore, target_tables: Collection[Table]
    ):
        self.lake = lake
        self.warehouse = warehouse
        self.wanted = target_tables

    def rows(self, table: Table) -> DataFrame:
        spark, read = self.lake.spark, self.lake.read
        match table:
            case tables.CANTONS:
                return dimensions.build_cantons(spark)
            case tables.MAIN_CATEGORIES:
                return dimensions.build_main_categories(spark)
            case tables.SUB_CATEGORIES:
                return dimensions.build_sub_categories(spark)
            case tables.POSTAL_CODES:
                postal_codes_df = dimensions.build_postal_codes(
                    read(lake_tables.ZIP_CODES)
                )
                return dimensions.backfill_postal_codes(
                    postal_codes_df, read(lake_tables.POWER_PLANTS)
                )
            case tables.OPERATORS:
                return dimensions.operators(read(lake_tables.EVSE_REGISTER))
            case tables.LOCATIONS:
                return dimensions.locations(read(lake_tables.STATION_LOCATIONS))
            case tables.EVSES:
                postal_codes_df = self.warehouse.read(tables.POSTAL_CODES)
                return dimensions.evses(
                    read(lake_tables.EVSE_REGISTER), postal_codes_df
                )
            case tables.CARS:
                return facts.cars(read(lake_tables.ELECTRIC_CARS))
            case tables.PLANTS:
                plants_df = facts.plants(read(lake_tables.POWER_PLANTS))
                return facts.with_postal_key(
                    plants_df, self.warehouse.read(tables.POSTAL_CODES)
                )
            case tables.COUNTERS:
                return self._counters
            case tables.COUNTER_COORDINATES:
                return dimensions.build_counter_coordinates(
                    filter_accepted(self._counters)
                )
            case tables.TRAFFIC:
                return facts.traffic(read(lake_tables.TRAFFIC_COUNTS))
            case tables.DAILY_FACT:
                return occupancy.daily_fact(
                    self._usage, read(lake_tables.EVSE_REGISTER)
                )
            case tables.PERIOD_FACT:
                return occupancy.period_fact(
                    self._usage, read(lake_tables.EVSE_REGISTER)
                )
        raise ValueError(f"{table.name} is not built from the lake.")

    @cached_property
    def _counters(self) -> DataFrame:
        return dimensions.counters(self.lake.read(lake_tables.COUNTER_SITES))

    @cached_property
    def _usage(self) -> DataFrame:
        usage_df = occupancy.compute_usage_per_day(
            self.lake.read(lake_tables.STATUS_LOG)
        )
        is_shared = (
            tables.DAILY_FACT in self.wanted and tables.PERIOD_FACT in self.wanted
        )
        return checkpoint(usage_df) if is_shared else usage_df
