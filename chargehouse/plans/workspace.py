"""Input marts and output stores for a single plan run."""

from pyspark.sql import DataFrame, SparkSession

from chargehouse.lake.reader import Lake
from chargehouse.storage.exports import CsvExportStore
from chargehouse.storage.scratch import new_scratch_path
from chargehouse.storage.store import TableStore
from chargehouse.storage.table import Table
from chargehouse.warehouse.marts import LakeMart, Mart, StoredMart


def open_lake_mart(spark: SparkSession, data_dir: str) -> LakeMart:
    return LakeMart(Lake(spark, data_dir))


def open_mart(spark: SparkSession, data_dir: str, warehouse_dir: str | None) -> Mart:
    """Open a mart over the stored warehouse if `warehouse_dir` is set, otherwise over the lake."""
    if warehouse_dir:
        return StoredMart(TableStore(spark, warehouse_dir))
    return open_lake_mart(spark, data_dir)


class Workspace:
    """A plan's output directory, containing its lake, warehouse and export stores."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.root = (output_dir or new_scratch_path(spark, "run")).rstrip("/")
        self.lake = TableStore(spark, f"{self.root}/lake")
        self.warehouse = TableStore(spark, f"{self.root}/warehouse")
        self.exports = CsvExportStore(spark, f"{self.root}/exports")

    def stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a warehouse table and read it back."""
        self.warehouse.write(table, df)
        return self.warehouse.read(table)
