"""Plans that replay the stored history through a streaming job and return its output table.

The history is replayed in several batches, and the job restarts from its checkpoint for each. Every
run starts with empty state in a new directory; see `chargehouse.streaming` for live jobs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from chargehouse.lake.loads import read_loaded_rows
from chargehouse.plans.workspace import Workspace, open_lake_mart
from chargehouse.sources.landing import open_landing
from chargehouse.storage.scratch import materialize
from chargehouse.storage.store import TableStore
from chargehouse.storage.table import Table
from chargehouse.streaming import live_arrivals
from chargehouse.streaming import status_jobs as jobs
from chargehouse.streaming.replay import replay_history
from chargehouse.streaming.sinks import StreamSink


def stream_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each landed status poll to the lake exactly once, in arrival order."""
    lake = _replay_polls(spark, data_dir, jobs.ingest_polls)
    return read_loaded_rows(lake, "status").drop("seq", "stamp")


def stream_polls_to_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive car arrivals from landed polls, applying corrections for late-arriving polls."""
    store = _replay_polls(spark, data_dir, live_arrivals.track_arrivals)
    return store.read_or_empty(live_arrivals.ARRIVALS).drop("date", "opens_day")


def stream_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate occupied minutes per charging point and day."""
    return _replay_status(spark, data_dir, jobs.daily_minutes, jobs.DAILY_MINUTES)


def stream_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a car arrives at a charging point."""
    return _replay_status(
        spark, data_dir, jobs.session_starts, jobs.SESSION_STARTS, "seq"
    )


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest status of each charging point."""
    return _replay_status(
        spark, data_dir, jobs.latest_status, jobs.LATEST_STATUS, "seq", "operator_id"
    )


def stream_canton_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly charging energy per canton."""
    mart = open_lake_mart(spark, data_dir)
    evse_lookup = materialize(
        jobs.build_power_canton_lookup(mart.evse_register, mart.evses)
    )
    job = partial(jobs.canton_hourly_energy, known_evses=evse_lookup)
    return _replay_status(spark, data_dir, job, jobs.HOURLY_ENERGY).drop("date")


def stream_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track periods of consecutive out-of-service statuses for each charging point."""
    return _replay_status(spark, data_dir, jobs.outage_periods, jobs.OUTAGES).drop(
        "date"
    )


def _replay_polls(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> TableStore:
    workspace = Workspace(spark)
    sink = StreamSink(workspace.lake, f"{workspace.root}/checkpoints/status_log")
    polls = open_landing(spark, data_dir).files("status")
    replay_history(
        polls, unix_micros("landed_at"), ["file_name", "body"], partial(job, sink=sink)
    )
    return workspace.lake


def _replay_status(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    table: Table,
    *further_columns: str,
) -> DataFrame:
    workspace = Workspace(spark)
    sink = StreamSink(workspace.warehouse, f"{workspace.root}/checkpoints/{table.name}")
    columns = ["evse_id", "evse_status", "stamp", *further_columns]
    replay_history(
        open_lake_mart(spark, data_dir).status_log,
        col("seq"),
        columns,
        partial(job, sink=sink),
    )
    return workspace.warehouse.read_or_empty(table)
