"""Compaction of the small files that frequent appends create in date-partitioned tables."""

import heapq
from collections import defaultdict
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargehouse.concurrency import run_concurrently
from chargehouse.storage import files
from chargehouse.storage.store import (
    NULL_PARTITION,
    TableStore,
    partition_of,
    get_quarantine_table,
)
from chargehouse.storage.table import Table

TARGET_FILE_BYTES = 128 * 2**20
# Streaming jobs compact a closed partition once it spans this many directories.
STREAM_MIN_FOLDERS = 8

_COMPACTED_SUFFIX = "-compacted"
# A _SUCCESS marker would be included in the partition's file count.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class _CompactionGroup(NamedTuple):
    """Files from one date partition, or from its quarantine, to compact into a single file."""

    rejected: bool
    date: str
    paths: tuple[str, ...]


def compact(
    store: TableStore,
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    min_folders: int = 1,
) -> None:
    """Compact each closed date partition and its quarantine into files of about `target_bytes`.

    A partition is closed once a later date has rows. It is eligible if it has gained rows since its
    last compaction and spans at least `min_folders` directories. Rows are unchanged, and
    incremental readers see no changes. All new files are published in a single commit, so an
    interrupted run leaves the old files live.

    Each output file is written by one task from whole input files. There is no shuffle or sort, so
    a task reads about `target_bytes` regardless of the partition size.
    """
    snapshot_log = store.editions(table)
    snapshot = snapshot_log.latest()
    source_folders, compaction_groups = [], []
    for (rejected, date), folders in _find_closed_partitions(snapshot.folders).items():
        if len(folders) < min_folders or f"{_COMPACTED_SUFFIX}/" in folders[-1]:
            continue
        sizes = {
            name: files.size(store.spark, f"{snapshot_log.folder}/{name}")
            for name in folders
        }
        if sum(size.length for size in sizes.values()) > target_bytes:
            sizes = {
                n: s for n, s in sizes.items() if 2 * s.length < target_bytes * s.files
            }
        n_files = -(-sum(size.length for size in sizes.values()) // target_bytes)
        if n_files < sum(size.files for size in sizes.values()):
            source_folders += sizes
            file_groups = _group_files_by_size(
                store, [f"{snapshot_log.folder}/{name}" for name in sizes], n_files
            )
            compaction_groups += [
                _CompactionGroup(rejected, date, paths) for paths in file_groups
            ]
    if compaction_groups:
        write_group = partial(_write_compacted_file, store, table, snapshot.number + 1)
        parallelism = store.spark.sparkContext.defaultParallelism
        compacted_folders = run_concurrently(
            store.spark, write_group, compaction_groups, at_once=parallelism
        )
        retained_folders = sorted(set(snapshot.folders) - set(source_folders))
        store.commit(
            table,
            replace(
                snapshot,
                number=snapshot.number + 1,
                folders=retained_folders + compacted_folders,
            ),
        )


def count_files_per_date(store: TableStore, table: Table) -> DataFrame:
    """Return the `count` of live data files for each `date`, without opening any files."""
    folders = store.live_folders(table)
    if not folders:
        return Table("files", "date date, count bigint").of(store.spark)
    reader = store.spark.read.format("binaryFile").option(
        "basePath", store.editions(table).folder
    )
    return reader.load(folders).groupBy(col("date").cast("date").alias("date")).count()


def _find_closed_partitions(folders: list[str]) -> dict[tuple[bool, str], list[str]]:
    """Return each closed partition's directories, oldest first, keyed by `(rejected, date)`."""
    folders_by_partition = defaultdict(list)
    for folder in folders:
        if partition_of(folder) != NULL_PARTITION:
            folders_by_partition[
                "/rejected=true" in folder, partition_of(folder)
            ].append(folder)
    latest_date = max(
        (date for rejected, date in folders_by_partition if not rejected), default=""
    )
    return {
        key: paths
        for key, paths in folders_by_partition.items()
        if key[1] < latest_date
    }


def _group_files_by_size(
    store: TableStore, folders: list[str], n_groups: int
) -> list[tuple[str, ...]]:
    """Bin-pack files into groups of similar size by adding each to the currently smallest group."""
    file_sizes = {}
    for folder in folders:
        file_sizes |= files.get_file_sizes(store.spark, f"{folder}/*.parquet")
    groups = [(0, ())] * n_groups
    for path in sorted(file_sizes, key=file_sizes.get, reverse=True):
        group_bytes, paths = groups[0]
        heapq.heapreplace(groups, (group_bytes + file_sizes[path], (*paths, path)))
    return [paths for _, paths in groups if paths]


def _write_compacted_file(
    store: TableStore, table: Table, number: int, merge: _CompactionGroup
) -> str:
    """Write the compacted file without committing it, and return its directory."""
    df = store.scan(get_quarantine_table(table), merge.paths).drop("date").coalesce(1)
    suffix = (
        f"{_COMPACTED_SUFFIX}/rejected={str(merge.rejected).lower()}/date={merge.date}"
    )
    writer = df.write.format("parquet").options(**_NO_SUCCESS_MARKER_OPTIONS)
    return store.editions(table).save(writer, number, suffix)
