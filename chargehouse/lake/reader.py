"""Read lake tables, whether loaded by this library or delivered by an external tool."""

import datetime
import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chargehouse.concurrency import run_concurrently
from chargehouse.lake import tables
from chargehouse.lake.tables import STATUS_LOG, with_load_metadata
from chargehouse.operators.frames import union_all
from chargehouse.storage.files import base_name, fingerprint, glob
from chargehouse.storage.store import MissingTableError, TableStore
from chargehouse.storage.table import Table

logger = logging.getLogger(__name__)


class SchemaError(ValueError):
    """Raised when a lake table is missing or does not match its declared schema."""


class Lake:
    """Reader for the lake at `root`.

    A table is either *loaded* from landed files into `store`, or *delivered* as plain Parquet named
    `<table>.parquet` in the read-only `delivered_root` (default: `root`). A loaded table takes
    precedence over a delivered one. The exceptions are status rows and plants, whose files are
    incremental: loaded status rows are unioned with the delivered ones, and loaded plants are
    upserted by ID.
    """

    def __init__(
        self, spark: SparkSession, root: str, delivered_root: str | None = None
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.delivered_root = (delivered_root or root).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        """Read the declared columns. Loaded status rows also include `file_name` as a sort key."""
        if table == STATUS_LOG:
            return self.status_log()
        if not self.store.exists(with_load_metadata(table)):
            return self._delivered(table)
        df = self.store.read(with_load_metadata(table)).select(*table.columns)
        if table == tables.POWER_PLANTS and self._is_delivered(table):
            return df.unionByName(
                self._delivered(table).join(df, "xtf_id", "left_anti")
            )
        return df

    def status_log(self, dates: Sequence[datetime.date] | None = None) -> DataFrame:
        """Read the status history, optionally pruned to `dates` to avoid a full scan."""
        dfs = []
        is_loaded = self.store.exists(with_load_metadata(STATUS_LOG))
        if is_loaded:
            loaded_df = self.store.read(with_load_metadata(STATUS_LOG), dates)
            dfs.append(loaded_df.select(*STATUS_LOG.columns, "file_name"))
        if not is_loaded or self._is_delivered(STATUS_LOG):
            delivered_df = self._delivered(STATUS_LOG)
            if dates is not None:
                filters = (
                    col("stamp").startswith(f"{day.year:04d}{day:%m%d}")
                    for day in dates
                )
                delivered_df = delivered_df.filter(
                    reduce(operator.or_, filters, lit(False))
                )
            dfs.append(delivered_df)
        return union_all(dfs)

    def validate(self) -> None:
        """Check that every lake table exists with its declared schema. Skip unknown tables."""
        paths = glob(self.spark, f"{self.delivered_root}/*.parquet")
        delivered_names = {base_name(path).removesuffix(".parquet") for path in paths}
        if unknown_names := delivered_names - {
            table.name for table in tables.ALL_TABLES
        }:
            logger.info(
                "Skipping unknown lake tables: %s", ", ".join(sorted(unknown_names))
            )
        errors = sum(
            run_concurrently(self.spark, self._problems, tables.ALL_TABLES), []
        )
        if errors:
            raise SchemaError("; ".join(errors))

    def fingerprint(self, source_tables: Sequence[Table] = tables.ALL_TABLES) -> str:
        """Return a fingerprint that changes whenever any of the tables changes."""
        loaded_paths = [
            path
            for table in source_tables
            for path in self.store.live_folders(with_load_metadata(table))
        ]
        return fingerprint(
            self.spark, self._delivered_paths(source_tables) + loaded_paths
        )

    def delivery_fingerprint(self, table: Table) -> str:
        """Return a fingerprint that changes whenever the table's delivered data changes."""
        return fingerprint(self.spark, self._delivered_paths([table]))

    def _delivered_paths(self, source_tables: Sequence[Table]) -> list[str]:
        return [
            self._path(table) for table in source_tables if self._is_delivered(table)
        ]

    def _problems(self, table: Table) -> list[str]:
        if not self._is_delivered(table):
            return (
                []
                if self.store.exists(with_load_metadata(table))
                else [f"{table.name} is missing"]
            )
        actual_types = dict(self.spark.read.parquet(self._path(table)).dtypes)
        return [
            f"{table.name}.{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in table.types.items()
            if actual_types.get(name) != expected_type
        ]

    def _delivered(self, table: Table) -> DataFrame:
        if not self._is_delivered(table):
            raise MissingTableError(
                f"There is no lake table {table.name} in {self.delivered_root}."
            )
        df = self.spark.read.schema(table.schema).parquet(self._path(table))
        return df.select(*table.columns)

    def _is_delivered(self, table: Table) -> bool:
        return bool(glob(self.spark, self._path(table)))

    def _path(self, table: Table) -> str:
        return f"{self.delivered_root}/{table.name}.parquet"
