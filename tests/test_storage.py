import csv
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from chargehouse.lake.tables import STATUS_LOG
from chargehouse.operators.changes import add_up, upsert
from chargehouse.storage import files, scratch
from chargehouse.storage.compaction import compact, count_files_per_date
from chargehouse.storage.database import default_database
from chargehouse.storage.store import MissingTableError
from chargehouse.storage.table import WriteMode, Table
from tests.builders import make_date, make_df, make_status_rows
from tests.comparing import assert_rows_equal
from tests.plans import plan_of, spy_on_method

SNAPSHOT_TABLE = Table(
    "amounts", "name string, date date, amount bigint", key=("name", "date")
)
DAILY_TABLE = replace(SNAPSHOT_TABLE, refresh=WriteMode.REPLACE_DATES)
APPEND_TABLE = replace(SNAPSHOT_TABLE, refresh=WriteMode.APPEND)
FIRST_BATCH = [
    ("a", make_date(1), 1),
    ("a", make_date(2), 2),
    ("b", make_date(2), None),
]
SECOND_BATCH = [("a", make_date(2), 20), ("a", make_date(3), 30)]


@pytest.mark.parametrize(
    ("table", "expected", "obsolete"),
    [
        (SNAPSHOT_TABLE, SECOND_BATCH, 1),
        (DAILY_TABLE, FIRST_BATCH[:1] + SECOND_BATCH, 0),
        (APPEND_TABLE, FIRST_BATCH + SECOND_BATCH, 0),
    ],
)
def test_second_write_follows_write_mode(spark, store, table, expected, obsolete):
    store.write(table, table.of(spark, FIRST_BATCH))
    store.write(table, table.of(spark, SECOND_BATCH))
    assert_rows_equal(store.read(table), expected)
    assert len(store.obsolete_editions(table)) == obsolete


def test_write_selects_columns_by_name_and_casts_to_schema(spark, store):
    store.write(
        SNAPSHOT_TABLE,
        make_df(
            spark,
            "amount int, extra int, date date, name string",
            [(1, 0, make_date(1), "a")],
        ),
    )
    assert dict(store.read(SNAPSHOT_TABLE).dtypes) == SNAPSHOT_TABLE.types
    assert_rows_equal(store.read(SNAPSHOT_TABLE), [("a", make_date(1), 1)])


def test_read_raises_for_missing_table_but_not_empty_table(spark, store):
    with pytest.raises(MissingTableError):
        store.read(DAILY_TABLE)
    store.write(DAILY_TABLE, DAILY_TABLE.of(spark))
    assert dict(store.read(DAILY_TABLE).dtypes) == DAILY_TABLE.types
    assert store.read(DAILY_TABLE).isEmpty()


def test_failed_write_raises_and_leaves_table_unchanged(spark, store):
    store.write(SNAPSHOT_TABLE, SNAPSHOT_TABLE.of(spark, FIRST_BATCH), "good")
    failing_col = when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
    failing_df = spark.range(0, 8, 1, 8).select(
        lit("x").alias("name"),
        lit(make_date(1)).alias("date"),
        failing_col.alias("amount"),
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        store.write(SNAPSHOT_TABLE, failing_df, "bad")
    assert_rows_equal(store.read(SNAPSHOT_TABLE), FIRST_BATCH)
    assert store.has_label(SNAPSHOT_TABLE, "good")

    store.write(SNAPSHOT_TABLE, SNAPSHOT_TABLE.of(spark, SECOND_BATCH))
    assert_rows_equal(store.read(SNAPSHOT_TABLE), SECOND_BATCH)
    assert len(store.obsolete_editions(SNAPSHOT_TABLE)) == 2


def test_rejected_rows_are_quarantined(spark, store):
    schema = f"{APPEND_TABLE.schema}, reject_reason string, rejected_record string"
    rejected_row = ("b", None, None, "no date", "b;;")
    store.write(
        APPEND_TABLE,
        make_df(spark, schema, [(*FIRST_BATCH[0], None, None), rejected_row]),
    )
    assert_rows_equal(store.read(APPEND_TABLE), FIRST_BATCH[:1])
    assert_rows_equal(store.read_rejected(APPEND_TABLE), [rejected_row])


def test_merge_rewrites_only_changed_date_partitions(spark, store):
    store.write(DAILY_TABLE, DAILY_TABLE.of(spark, FIRST_BATCH))
    first_day_path = store.live_folders(DAILY_TABLE)[0]
    store.merge(DAILY_TABLE, DAILY_TABLE.of(spark, SECOND_BATCH), add_up)
    assert_rows_equal(
        store.read(DAILY_TABLE),
        [FIRST_BATCH[0], ("a", make_date(2), 22), FIRST_BATCH[2], SECOND_BATCH[1]],
    )
    assert first_day_path in store.live_folders(DAILY_TABLE)


def test_merge_rewrites_only_changed_buckets(spark, store):
    bucketed_table = replace(
        SNAPSHOT_TABLE, key=("name",), refresh=WriteMode.REPLACE_BUCKETS, buckets=4
    )
    rows = [(str(i), make_date(1), i) for i in range(40)]
    store.write(bucketed_table, bucketed_table.of(spark, rows))
    paths_before = set(store.live_folders(bucketed_table))
    store.merge(
        bucketed_table, bucketed_table.of(spark, [("0", make_date(2), -1)]), upsert
    )
    assert_rows_equal(store.read(bucketed_table), [("0", make_date(2), -1), *rows[1:]])
    assert (
        len(paths_before) == 4
        and len(paths_before & set(store.live_folders(bucketed_table))) == 3
    )


def test_write_can_clear_dates_or_overwrite_entire_table(spark, store):
    store.write(DAILY_TABLE, DAILY_TABLE.of(spark, FIRST_BATCH))
    store.write(
        DAILY_TABLE, DAILY_TABLE.of(spark, SECOND_BATCH[1:]), clear=[make_date(2)]
    )
    assert_rows_equal(store.read(DAILY_TABLE), [FIRST_BATCH[0], SECOND_BATCH[1]])
    store.write(DAILY_TABLE, DAILY_TABLE.of(spark, SECOND_BATCH[:1]), whole=True)
    assert_rows_equal(store.read(DAILY_TABLE), SECOND_BATCH[:1])


def test_commit_file_operation_count_is_independent_of_history_length(
    spark, store, monkeypatch
):
    store.write(DAILY_TABLE, DAILY_TABLE.of(spark, FIRST_BATCH))
    manifest_dir = Path(store.root, DAILY_TABLE.name, "_manifests")
    call_counts = Counter()
    original_resolve = files._resolve
    first_manifest = (manifest_dir / "000000001.json").read_text()
    for num_commits in (10, 10_000):
        # Simulate earlier commits, each with an empty directory and a copy of the first manifest.
        for version in range(2, num_commits + 1):
            manifest = first_manifest.replace('"number": 1,', f'"number": {version},')
            (manifest_dir / f"{version:09d}.json").write_text(manifest)
            (manifest_dir.parent / f"edition={version:09d}-old").mkdir(exist_ok=True)
        files.write_text(spark, str(manifest_dir / "latest"), str(num_commits))
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "_resolve",
                lambda *args: call_counts.update([num_commits])
                or original_resolve(*args),
            )
            store.merge(DAILY_TABLE, DAILY_TABLE.of(spark, SECOND_BATCH), add_up)
        assert store.last_edition(DAILY_TABLE) == num_commits + 1
    assert call_counts[10] == call_counts[10_000] < 20


def test_read_finds_latest_commit_when_version_hint_is_stale_or_corrupt(spark, store):
    for rows in (FIRST_BATCH, SECOND_BATCH):
        store.write(SNAPSHOT_TABLE, SNAPSHOT_TABLE.of(spark, rows))
    hint_path = Path(store.root, SNAPSHOT_TABLE.name, "_manifests", "latest")
    files.write_text(spark, str(hint_path), "1")
    assert_rows_equal(store.read(SNAPSHOT_TABLE), SECOND_BATCH)
    # Deliberately corrupt the file so that it no longer matches its checksum.
    hint_path.write_text("7")
    assert_rows_equal(store.read(SNAPSHOT_TABLE), SECOND_BATCH)


def test_compaction_is_idempotent_and_recompacts_closed_dates_after_late_data(
    spark, store, monkeypatch
):
    rows = [*FIRST_BATCH, *SECOND_BATCH, ("undated", None, 0)]
    for _ in range(3):
        store.write(APPEND_TABLE, APPEND_TABLE.of(spark, rows), "kept")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "commit", lambda *_: 1 / 0)
        compact(store, APPEND_TABLE)
    assert_rows_equal(
        count_files_per_date(store, APPEND_TABLE).select("count"), [(3,)] * 4
    )

    compact(store, APPEND_TABLE)
    assert_rows_equal(
        count_files_per_date(store, APPEND_TABLE),
        [(make_date(1), 1), (make_date(2), 1), (make_date(3), 3), (None, 3)],
    )
    assert (
        store.has_label(APPEND_TABLE, "kept")
        and store.dates_written_after(APPEND_TABLE, 3) == []
    )
    compact(store, APPEND_TABLE)
    assert store.last_edition(APPEND_TABLE) == 4

    store.write(APPEND_TABLE, APPEND_TABLE.of(spark, FIRST_BATCH[:1]))
    compact(store, APPEND_TABLE, target_bytes=100)
    assert store.last_edition(APPEND_TABLE) == 5
    compact(store, APPEND_TABLE)
    assert len(store.live_folders(APPEND_TABLE, partitions=[make_date(1)])) == 1
    assert_rows_equal(store.read(APPEND_TABLE), rows * 3 + FIRST_BATCH[:1])


def test_compaction_rewrites_large_partition_into_balanced_files_without_shuffle(
    spark, store, monkeypatch
):
    schema = f"{APPEND_TABLE.schema}, reject_reason string, rejected_record string"
    valid_rows = [
        *((str(n), make_date(1), n) for n in range(2000)),
        ("a", make_date(2), 0),
    ]
    rejected_row = ("b", make_date(1), None, "no amount", "b;;")
    for _ in range(6):
        store.write(
            APPEND_TABLE,
            make_df(
                spark,
                schema,
                [*((*row, None, None) for row in valid_rows), rejected_row],
            ),
        )

    def get_folder_sizes():
        return [
            files.size(spark, path)
            for path in store.live_folders(APPEND_TABLE, partitions=[make_date(1)])
        ]

    target_bytes = 2 * max(size.length for size in get_folder_sizes()) + 1
    plans = spy_on_method(
        monkeypatch, DataFrameWriter, "save", lambda writer: plan_of(writer._df)
    )
    compact(store, APPEND_TABLE, target_bytes)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert [
        size.files for size in get_folder_sizes() if size.length <= target_bytes
    ] == [1, 1, 1]
    assert len(store.live_folders(APPEND_TABLE, rejected=True)) == 1
    assert_rows_equal(store.read(APPEND_TABLE), valid_rows * 6)
    assert_rows_equal(store.read_rejected(APPEND_TABLE), [rejected_row] * 6)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(fake_spark, "step")


@pytest.fixture
def database(spark):
    with default_database(spark) as embedded_db:
        yield embedded_db


def test_database_load_replaces_dates_and_deduplicates_rows(spark, database):
    padded_row = ("a ", make_date(3), 30)
    database.replace_dates(DAILY_TABLE, DAILY_TABLE.of(spark, FIRST_BATCH))
    assert_rows_equal(database.read(DAILY_TABLE), FIRST_BATCH)
    for _ in range(2):
        database.replace_dates(
            DAILY_TABLE,
            DAILY_TABLE.of(spark, [*SECOND_BATCH, *SECOND_BATCH, padded_row]),
        )
    assert_rows_equal(
        database.read(DAILY_TABLE), [FIRST_BATCH[0], *SECOND_BATCH, padded_row]
    )


def test_database_load_fails_on_duplicate_key_and_leaves_table_unchanged(
    spark, database
):
    database.replace_dates(DAILY_TABLE, DAILY_TABLE.of(spark, FIRST_BATCH))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace_dates(
            DAILY_TABLE,
            DAILY_TABLE.of(spark, [("a", make_date(2), 1), ("a", make_date(2), 2)]),
        )
    assert_rows_equal(database.read(DAILY_TABLE), FIRST_BATCH)


def test_database_load_uses_existing_schema_and_validates_varchar_length(
    spark, database
):
    database._execute(
        'CREATE TABLE "amounts" ("amount" BIGINT, "date" DATE, "name" VARCHAR(3))'
    )
    database.replace_dates(DAILY_TABLE, DAILY_TABLE.of(spark, FIRST_BATCH))
    with pytest.raises(ValueError, match="only 3 characters"):
        database.replace_dates(
            DAILY_TABLE,
            DAILY_TABLE.of(spark, [*SECOND_BATCH, ("long", make_date(9), 1)]),
        )
    assert_rows_equal(database.read(DAILY_TABLE), FIRST_BATCH)


def test_database_load_sizes_new_string_columns_to_fit_data(spark, database):
    rows = [("é" * 1500, make_date(1), 1)]
    database.replace_dates(DAILY_TABLE, DAILY_TABLE.of(spark, rows))
    assert_rows_equal(database.read(DAILY_TABLE), rows)
