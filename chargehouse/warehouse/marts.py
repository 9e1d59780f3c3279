"""Data marts for reports, read from a stored warehouse or derived from the lake on the fly.

Both marts expose the same DataFrames. EVSEs are denormalised with their postal code and canton,
and counters with their coordinates, so reports do not have to join across the snowflake schema.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from chargehouse.lake import tables as lake_tables
from chargehouse.lake.reader import Lake
from chargehouse.operators.screening import filter_accepted
from chargehouse.storage.store import TableStore
from chargehouse.warehouse import dimensions, facts, legacy, occupancy, tables


@dataclass
class StoredMart:
    """Reads the tables that `build_warehouse` wrote."""

    warehouse: TableStore

    @cached_property
    def daily_fact(self) -> DataFrame:
        return self.warehouse.read(tables.DAILY_FACT)

    @cached_property
    def evses(self) -> DataFrame:
        postal_codes_df = self.warehouse.read(tables.POSTAL_CODES)
        joined_df = self.warehouse.read(tables.EVSES).join(
            postal_codes_df, "id_postal_code", "left"
        )
        return joined_df.drop("id_postal_code", "backfilled")

    @cached_property
    def locations(self) -> DataFrame:
        return self.warehouse.read(tables.LOCATIONS)

    @cached_property
    def cars(self) -> DataFrame:
        return self.warehouse.read(tables.CARS)

    @cached_property
    def plants(self) -> DataFrame:
        return self.warehouse.read(tables.PLANTS).drop("id_postal_code")

    @cached_property
    def counters(self) -> DataFrame:
        coordinates_df = self.warehouse.read(tables.COUNTER_COORDINATES).drop("nr")
        return self.warehouse.read(tables.COUNTERS).join(
            coordinates_df, "nr_measuring_point", "left"
        )

    @cached_property
    def traffic(self) -> DataFrame:
        return self.warehouse.read(tables.TRAFFIC)


@dataclass
class LakeMart:
    """Derives tables from the lake without storing them, so a report runs as one query plan."""

    lake: Lake

    @cached_property
    def status_log(self) -> DataFrame:
        return self.lake.read(lake_tables.STATUS_LOG)

    @cached_property
    def evse_register(self) -> DataFrame:
        return self.lake.read(lake_tables.EVSE_REGISTER)

    @cached_property
    def postal_pairs(self) -> DataFrame:
        return dimensions.postal_pairs(self.lake.read(lake_tables.ZIP_CODES))

    @cached_property
    def daily_fact(self) -> DataFrame:
        return occupancy.daily_fact(
            occupancy.compute_usage_per_day(self.status_log), self.evse_register
        )

    @cached_property
    def fact_with_legacy_cars(self) -> DataFrame:
        usage_df = legacy.compute_usage_with_legacy_cars(self.status_log)
        return occupancy.daily_fact(usage_df, self.evse_register)

    @cached_property
    def period_fact(self) -> DataFrame:
        return occupancy.period_fact(
            occupancy.compute_usage_per_day(self.status_log), self.evse_register
        )

    @cached_property
    def evses(self) -> DataFrame:
        return filter_accepted(dimensions.evses(self.evse_register, self.postal_pairs))

    @cached_property
    def locations(self) -> DataFrame:
        return filter_accepted(
            dimensions.locations(self.lake.read(lake_tables.STATION_LOCATIONS))
        )

    @cached_property
    def cars(self) -> DataFrame:
        return facts.cars(self.lake.read(lake_tables.ELECTRIC_CARS))

    @cached_property
    def plants(self) -> DataFrame:
        return filter_accepted(
            facts.plants(self.lake.read(lake_tables.POWER_PLANTS))
        ).drop("postal_code")

    @cached_property
    def counters(self) -> DataFrame:
        return filter_accepted(
            dimensions.counters(self.lake.read(lake_tables.COUNTER_SITES))
        )

    @cached_property
    def traffic(self) -> DataFrame:
        return facts.traffic(self.lake.read(lake_tables.TRAFFIC_COUNTS))


Mart = StoredMart | LakeMart
