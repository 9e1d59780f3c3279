"""Parquet tables stored under a common root directory.

    <root>/<table>/edition=<number>-<id>/rejected=<false|true>[/<partition>]/part-*.parquet

Valid and quarantined rows are saved in the same write, so they are always consistent and the input
is read only once. Partitions are either dates or hash buckets of the key.
"""

import datetime
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chargehouse.operators.screening import REJECT_REASON_COL, REJECTED_RECORD_COL
from chargehouse.storage import catalog
from chargehouse.storage.editions import Snapshot, SnapshotLog
from chargehouse.storage.files import base_name, glob
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.table import WriteMode, Table

CombineFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
PartitionValues = Collection[datetime.date | int | None]

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32


class MissingTableError(LookupError):
    """Raised when a job requests a table that has never been written."""


class TableStore:
    """Reads and writes declared tables under `root`, which may be any Hadoop-compatible path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(
        self,
        table: Table,
        rows: DataFrame,
        label: str = "",
        *,
        whole: bool = False,
        clear: PartitionValues = (),
    ) -> None:
        """Write `rows` atomically, using the write mode in `table.refresh`.

        Partitions in `clear` are overwritten even if they receive no new rows, and `whole`
        overwrites the entire table. Rows with a `reject_reason` go to the table's quarantine.
        `label` identifies the input, so a resumed job can use `has_label` to skip this write.
        """
        has_reject_col = REJECT_REASON_COL in rows.columns
        output_df = table.conform(
            rows, *([REJECT_REASON_COL, REJECTED_RECORD_COL] if has_reject_col else [])
        )
        partition_cols = {
            "rejected": (
                col(REJECT_REASON_COL).isNotNull() if has_reject_col else lit(False)
            )
        }
        if table.partitioned_by:
            partition_cols[table.partitioned_by] = table.partition()
        output_df = output_df.withColumns(partition_cols)
        if table.partitioned_by:
            # Rebalance to avoid every task writing a small file to every partition.
            output_df = output_df.hint("rebalance", table.partitioned_by)

        snapshot = self.editions(table).latest()
        added_folders = self.save_folders(table, output_df, snapshot.number + 1)
        affected_partitions = {
            *map(partition_of, added_folders),
            *map(_format_partition_value, clear),
        }
        if whole or table.refresh is WriteMode.REPLACE:
            replaced_partitions = affected_partitions = affected_partitions | set(
                map(partition_of, snapshot.folders)
            )
        elif table.refresh is WriteMode.APPEND:
            replaced_partitions = set(map(_format_partition_value, clear))
        else:
            replaced_partitions = affected_partitions
        retained_folders = [
            folder
            for folder in snapshot.folders
            if partition_of(folder) not in replaced_partitions
        ]
        partition_versions = snapshot.changed | dict.fromkeys(
            affected_partitions, snapshot.number + 1
        )
        self.commit(
            table,
            Snapshot(
                snapshot.number + 1,
                label,
                retained_folders + added_folders,
                partition_versions,
            ),
        )

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        combine_fn: CombineFn,
        label: str = "",
    ) -> None:
        """Write `combine_fn(existing_df, changes_df, key)`, rewriting only affected partitions."""
        partitions = None
        if table.partitioned_by:
            changes_df = checkpoint(changes_df)
            partitions = collect_partition_values(changes_df, table.partition())
        existing_df = self.read_or_empty(table, partitions)
        self.write(
            table,
            combine_fn(existing_df, changes_df, table.key),
            label,
            clear=partitions or (),
        )

    def read(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame.

        If `partitions` is given, all other partitions are pruned before files are listed.
        """
        snapshot = self.editions(table).latest()
        if not snapshot.number:
            raise MissingTableError(f"There is no table {table.name} in {self.root}.")
        return self.scan(table, self._paths(table, snapshot, False, partitions))

    def read_or_empty(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table has never been written."""
        return self.scan(table, self.live_folders(table, partitions=partitions))

    def read_rejected(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Read quarantined rows: any available column values, the reject reason and the raw record."""
        return self.scan(
            get_quarantine_table(table), self.live_folders(table, True, partitions)
        )

    def exists(self, table: Table) -> bool:
        return self.last_edition(table) > 0

    def label(self, table: Table) -> str | None:
        """Return the label of the table's latest commit."""
        return self.editions(table).latest().label

    def has_label(self, table: Table, label: str) -> bool:
        return self.label(table) == label

    def live_folders(
        self,
        table: Table,
        rejected: bool = False,
        partitions: PartitionValues | None = None,
    ) -> list[str]:
        """List the data directories of the latest snapshot, for use with any Parquet reader."""
        return self._paths(table, self.editions(table).latest(), rejected, partitions)

    def last_edition(self, table: Table) -> int:
        """Return the table's latest committed version, or 0 if there is none."""
        return self.editions(table).latest().number

    def dates_written_after(self, table: Table, version: int) -> list[datetime.date]:
        """Return the date partitions modified after `version`, using only the manifest."""
        partition_versions = self.editions(table).latest().changed
        changed_dates = {
            name for name, modified in partition_versions.items() if modified > version
        } - {NULL_PARTITION}
        return sorted(map(datetime.date.fromisoformat, changed_dates))

    def obsolete_editions(self, table: Table) -> list[str]:
        """List superseded and orphaned directories, which a retention job may delete."""
        return self.editions(table).obsolete()

    def editions(self, table: Table) -> SnapshotLog:
        return SnapshotLog(self.spark, f"{self.root}/{table.name}")

    def save_folders(
        self, table: Table, rows: DataFrame, version: int, suffix: str = ""
    ) -> list[str]:
        """Write rows that already have their partition columns, without committing them.

        A task limited to one open file must buffer all its rows to sort them by partition. To avoid
        this, concurrent file writers are enabled for the session unless a limit is already set.
        """
        if rows.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
            rows.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        snapshot_log = self.editions(table)
        partition_cols = (
            ["rejected", table.partitioned_by] if table.partitioned_by else ["rejected"]
        )
        name = snapshot_log.save(
            rows.write.format("parquet").partitionBy(*partition_cols), version, suffix
        )
        pattern = "/".join(
            [snapshot_log.folder, name, *(f"{column}=*" for column in partition_cols)]
        )
        return [path[path.rindex(name) :] for path in glob(self.spark, pattern)]

    def commit(self, table: Table, snapshot: Snapshot) -> None:
        """Commit the snapshot and update the table's catalog views."""
        self.editions(table).commit(snapshot)
        self.repoint([table])

    def repoint(self, tables: Iterable[Table]) -> None:
        """Update the tables' catalog views, which may be stale if a job stopped right after a commit."""
        for table in tables:
            catalog.repoint(self.editions(table), table)

    def scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read the table's rows from the given paths."""
        if not paths:
            return table.of(self.spark).limit(0)
        reader = self.spark.read.schema(
            f"{table.schema}, edition string, rejected boolean"
        )
        df = reader.option("basePath", f"{self.root}/{table.name}").parquet(*paths)
        return df.select(*table.columns)

    def _paths(
        self,
        table: Table,
        snapshot: Snapshot,
        rejected: bool,
        partitions: PartitionValues | None,
    ) -> list[str]:
        rejected_segment = f"/rejected={str(rejected).lower()}"
        partition_filter = (
            None
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in snapshot.folders
            if rejected_segment in folder
            and (partition_filter is None or partition_of(folder) in partition_filter)
        ]


def get_quarantine_table(table: Table) -> Table:
    return Table(
        table.name,
        f"{table.schema}, {REJECT_REASON_COL} string, {REJECTED_RECORD_COL} string",
    )


def collect_partition_values(rows: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct partition values. Dates and buckets are few enough to fit on the driver."""
    return [value for (value,) in rows.select(partition_col).distinct().collect()]


def partition_of(folder: str) -> str:
    """Extract the partition value from the last segment of a directory path."""
    return base_name(folder).partition("=")[2]


def _format_partition_value(value: datetime.date | int | None) -> str:
    return NULL_PARTITION if value is None else str(value)
