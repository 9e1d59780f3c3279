"""Load landed files into the lake. Every load is idempotent and resumable."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chargehouse.concurrency import run_concurrently
from chargehouse.lake import tables
from chargehouse.lake.tables import with_load_metadata
from chargehouse.operators.frames import prepend_literal_columns, union_all
from chargehouse.operators.ordering import compute_equal_width_ranges
from chargehouse.operators.skew import repartition_if_small
from chargehouse.sources import csv_extracts, json_feeds, packed_files
from chargehouse.sources.landing import BUNDLES, Landing
from chargehouse.storage.compaction import STREAM_MIN_FOLDERS, compact
from chargehouse.storage.scratch import materialize
from chargehouse.storage.store import TableStore, collect_partition_values
from chargehouse.storage.table import Table

logger = logging.getLogger(__name__)


class DatasetLoader(NamedTuple):
    parse: Callable[[DataFrame], DataFrame]
    table: Table


STATUS_HISTORY = with_load_metadata(tables.STATUS_LOG)
DATASET_LOADERS = {
    "status": DatasetLoader(json_feeds.status_rows, STATUS_HISTORY),
    "evse": DatasetLoader(
        json_feeds.register_rows, with_load_metadata(tables.EVSE_REGISTER)
    ),
    "locations": DatasetLoader(
        json_feeds.location_rows, with_load_metadata(tables.STATION_LOCATIONS)
    ),
    "postal": DatasetLoader(
        csv_extracts.postal_rows, with_load_metadata(tables.ZIP_CODES)
    ),
    "cars": DatasetLoader(
        csv_extracts.car_rows, with_load_metadata(tables.ELECTRIC_CARS)
    ),
    "traffic": DatasetLoader(
        csv_extracts.traffic_rows, with_load_metadata(tables.TRAFFIC_COUNTS)
    ),
    "counters": DatasetLoader(
        packed_files.counter_rows, with_load_metadata(tables.COUNTER_SITES)
    ),
    "plants": DatasetLoader(
        packed_files.plant_rows, with_load_metadata(tables.POWER_PLANTS)
    ),
}


def load(
    landing: Landing, lake: TableStore, datasets: Sequence[str] = tuple(DATASET_LOADERS)
) -> None:
    """Append new status polls to the history and overwrite the other tables from their files."""
    run_concurrently(
        lake.spark, lambda dataset: _load_dataset(landing, lake, dataset), datasets
    )


def append_status_polls(files_df: DataFrame, lake: TableStore) -> None:
    """Append status polls that have not already been loaded or quarantined.

    Load state is derived from the history table itself, so an interruption cannot leave the two
    out of sync. Only the date partitions of the input files are checked, and closed partitions
    are compacted after the write.
    """
    if lake.exists(STATUS_HISTORY):
        # Materialize the new file names so Spark knows their size and can join without a shuffle.
        new_names_df = materialize(
            _filter_new_polls(files_df.select("file_name"), lake)
        )
        if new_names_df.isEmpty():
            return
        files_df = files_df.join(new_names_df, "file_name", "left_semi")
    lake.write(STATUS_HISTORY, json_feeds.status_rows(files_df))
    compact(lake, STATUS_HISTORY, min_folders=STREAM_MIN_FOLDERS)


def append_status_log(
    log_df: DataFrame, lake: TableStore, num_batches: int = 1
) -> None:
    """Append log rows above the history's `seq` high-water mark, in `num_batches` ranges."""
    existing_df = lake.read_or_empty(STATUS_HISTORY).filter(col("file_name").isNull())
    if (max_seq := existing_df.agg(F.max("seq")).first()[0]) is not None:
        log_df = log_df.filter(col("seq") > max_seq)
        if log_df.isEmpty():
            return
    new_df = json_feeds.with_capture_time_from_stamp(
        log_df.withColumn("file_name", lit(None))
    )
    for bounds in compute_equal_width_ranges(log_df, col("seq"), num_batches):
        lake.write(STATUS_HISTORY, new_df.filter(col("seq").between(*bounds)))


def read_loaded_rows(lake: TableStore, dataset: str) -> DataFrame:
    """Read a dataset's loaded rows, including their source `file_name`."""
    return lake.read(DATASET_LOADERS[dataset].table)


def build_load_audit(
    landing: Landing, lake: TableStore, datasets: Sequence[str] = tuple(DATASET_LOADERS)
) -> DataFrame:
    """List every file that landed with the datasets and the number of rows loaded from it."""

    def read_lineage(dataset: str) -> DataFrame:
        names_df = read_loaded_rows(lake, dataset).select("file_name")
        return prepend_literal_columns(
            names_df, source_table=BUNDLES[dataset].name, dataset=dataset
        )

    join_keys = ["source_table", "file_name", "dataset"]
    counts_df = union_all(map(read_lineage, datasets)).groupBy(*join_keys).count()
    audit_df = landing.inventory(datasets).join(counts_df, join_keys, "left")
    return audit_df.select(*join_keys, coalesce("count", lit(0)).alias("rows_loaded"))


def _filter_new_polls(names_df: DataFrame, lake: TableStore) -> DataFrame:
    dates = collect_partition_values(json_feeds.with_capture_time(names_df), "date")
    first_rows_df = lake.read(STATUS_HISTORY, dates).filter(col("seq") == 0)
    processed_df = union_all([first_rows_df, lake.read_rejected(STATUS_HISTORY, dates)])
    return names_df.join(processed_df, "file_name", "left_anti")


def _load_dataset(landing: Landing, lake: TableStore, dataset: str) -> None:
    files_df = repartition_if_small(landing.files(dataset), "file_name")
    if dataset == "status":
        append_status_polls(files_df, lake)
        return
    parse, table = DATASET_LOADERS[dataset]
    fingerprint = landing.fingerprint(dataset)
    if lake.has_label(table, fingerprint):
        logger.info("%s already holds the landed files.", table.name)
    elif "row_index" in table.types:
        lake.write(table, csv_extracts.with_row_index(parse(files_df)), fingerprint)
    else:
        lake.write(table, parse(files_df), fingerprint)
