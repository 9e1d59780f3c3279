"""CSV exports that round-trip without data loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, spark_partition_id

from chargehouse.storage.editions import Snapshot, SnapshotLog
from chargehouse.storage.store import MissingTableError
from chargehouse.storage.table import Table

# Quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark pads part numbers to five digits, so file names sort numerically only within this range.
_PARTS_PER_RANGE = 100_000
# Strings may contain line breaks, so files are not splittable and each is read by a single task.
_MAX_ROWS_PER_FILE = 1_000_000


class CsvExportStore:
    """Stores each dataset as a directory of CSV files. Each write replaces it atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(
        self, table: Table, rows: DataFrame, sorted_by: str | None = None
    ) -> None:
        """Write size-limited files. If `rows` are `sorted_by` a column, paths sort in that order."""
        rows, partition_cols = table.conform(rows), []
        if sorted_by:
            range_id = floor(spark_partition_id() / _PARTS_PER_RANGE)
            rows = rows.withColumn("range", format_string("%05d", range_id))
            partition_cols = ["range"]
            rows = rows.sortWithinPartitions("range", sorted_by)
        snapshot_log = self._editions(table)
        version = snapshot_log.latest().number + 1
        writer = (
            rows.write.format("csv")
            .options(**_CSV_OPTIONS)
            .partitionBy(*partition_cols)
        )
        writer = writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
        snapshot_log.commit(
            Snapshot(version, folders=[snapshot_log.save(writer, version)])
        )

    def folder(self, table: Table) -> str:
        """Return the directory of the current export."""
        snapshot_log = self._editions(table)
        for name in snapshot_log.latest().folders:
            return f"{snapshot_log.folder}/{name}"
        raise MissingTableError(f"There is no export {table.name} in {self.root}.")

    def read(self, table: Table) -> DataFrame:
        # Spark also reads "" as null unless `nullValue` is set to a different string.
        null_sentinel = uuid.uuid4().hex
        reader = self.spark.read.schema(table.schema).options(
            **_CSV_OPTIONS, recursiveFileLookup=True
        )
        return reader.csv(
            self.folder(table), nullValue=null_sentinel, multiLine=True, mode="FAILFAST"
        )

    def _editions(self, table: Table) -> SnapshotLog:
        return SnapshotLog(self.spark, f"{self.root}/{table.name}")
