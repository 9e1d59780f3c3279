"""Streaming jobs over the status feed. Each returns its running query.

Polls can arrive days late and must still be counted, so there is no watermark and a state store
could never evict old dates. Jobs whose result grows over time therefore aggregate each micro-batch
independently and merge it into their stored table. This also allows partial aggregation of skewed
EVSE keys before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chargehouse.codes import OUT_OF_SERVICE
from chargehouse.functions.energy import charging_kwh
from chargehouse.functions.stamps import date_of, hour_start
from chargehouse.lake.loads import append_status_polls
from chargehouse.operators import arrivals
from chargehouse.operators.changes import (
    add_up,
    apply_changes,
    get_changed_rows,
    upsert,
)
from chargehouse.operators.frames import sum_columns, union_all
from chargehouse.operators.periods import (
    MAX_GAP_SECONDS,
    build_bucketed_periods,
    merge_periods,
)
from chargehouse.operators.samples import (
    is_occupied,
    filter_occupied_samples,
    filter_valid_samples,
)
from chargehouse.storage.compaction import STREAM_MIN_FOLDERS, compact
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.table import WriteMode, Table
from chargehouse.streaming.sinks import StreamSink
from chargehouse.warehouse.occupancy import EXCLUDED_EVSES, get_max_power_per_evse

DAILY_MINUTES = Table(
    "live_daily_minutes",
    "evse_id string, date date, day_occupancy bigint",
    key=("evse_id", "date"),
    refresh=WriteMode.REPLACE_DATES,
)
HOURLY_ENERGY = Table(
    "live_canton_hourly_energy",
    """canton_abbreviation string, date date, hour_start timestamp, occupied_minutes bigint,
    kwh double""",
    key=("canton_abbreviation", "date", "hour_start"),
    refresh=WriteMode.REPLACE_DATES,
)
LATEST_STATUS = Table(
    "live_latest_status",
    """evse_id string, operator_id string, evse_status string, last_seen_at timestamp,
    last_occupied_at timestamp""",
    key=("evse_id",),
    refresh=WriteMode.REPLACE_BUCKETS,
)
OUTAGES = Table(
    "live_outage_periods",
    "evse_id string, first_seen_at timestamp, last_seen_at timestamp, n_samples bigint, date date",
    key=("evse_id", "first_seen_at", "date"),
    refresh=WriteMode.REPLACE_DATES,
)
SESSION_STARTS = Table(
    "live_session_starts",
    "seq bigint, evse_id string, started_at timestamp",
    refresh=WriteMode.APPEND,
    dated_by="started_at",
)
LATEST_SAMPLES = Table(
    "live_newest_samples",
    "evse_id string, sampled_at timestamp, occupied boolean",
    key=("evse_id",),
    refresh=WriteMode.REPLACE_BUCKETS,
)


def ingest_polls(files: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append each poll to the lake in `sink.store` exactly once, and quarantine malformed ones."""
    return sink.start(
        files, lambda batch_df, _: append_status_polls(batch_df, sink.store)
    )


def daily_minutes(status: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain the occupied minutes per EVSE and day."""

    def aggregate_minutes(batch_df: DataFrame) -> DataFrame:
        grouped = filter_occupied_samples(batch_df).groupBy(*DAILY_MINUTES.key)
        return grouped.agg(count("*").alias("day_occupancy"))

    return sink.merge_into(DAILY_MINUTES, status, aggregate_minutes, add_up)


def build_power_canton_lookup(register_df: DataFrame, evses_df: DataFrame) -> DataFrame:
    """Return the rated power and, if known, the canton of each EVSE that the daily fact covers."""
    cantons_df = evses_df.select("evse_id", "canton_abbreviation")
    return get_max_power_per_evse(register_df, EXCLUDED_EVSES).join(
        cantons_df, "evse_id", "left"
    )


def canton_hourly_energy(
    status: DataFrame, sink: StreamSink, known_evses: DataFrame
) -> StreamingQuery:
    """Maintain occupied minutes and kWh per canton and clock hour.

    Only EVSEs in `known_evses`, the output of `build_power_canton_lookup`, are included.
    """

    def aggregate_energy(batch_df: DataFrame) -> DataFrame:
        return (
            filter_occupied_samples(batch_df)
            .groupBy(
                "evse_id", "date", hour_start(col("sampled_at")).alias("hour_start")
            )
            .agg(count("*").alias("occupied_minutes"))
            .join(known_evses, "evse_id")
            .withColumn("kwh", charging_kwh(col("occupied_minutes"), col("power_kw")))
            .groupBy(*HOURLY_ENERGY.key)
            .agg(*sum_columns("occupied_minutes", "kwh"))
        )

    return sink.merge_into(HOURLY_ENERGY, status, aggregate_energy, add_up)


def latest_status(status: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Maintain each EVSE's current status.

    The state is bounded at one row per EVSE, so it is kept in Spark's state store.
    """
    latest_sample = F.max(struct("sampled_at", "seq", "operator_id", "evse_status"))
    latest_df = (
        filter_valid_samples(status)
        .groupBy("evse_id")
        .agg(
            latest_sample["operator_id"].alias("operator_id"),
            latest_sample["evse_status"].alias("evse_status"),
            latest_sample["sampled_at"].alias("last_seen_at"),
            F.max(when(is_occupied(), col("sampled_at"))).alias("last_occupied_at"),
        )
    )

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        # A replayed batch must run to rebuild Spark's state; the upsert is idempotent.
        sink.store.merge(LATEST_STATUS, updates_df, upsert, label)

    return sink.start(latest_df, upsert_batch, mode="update")


def outage_periods(
    status: DataFrame, sink: StreamSink, gap_seconds: int = MAX_GAP_SECONDS
) -> StreamingQuery:
    """Maintain each EVSE's out-of-service periods. Late samples can merge two periods into one.

    Periods are partitioned by their end `date`, so a micro-batch reads only the partitions that
    its earliest sample can affect, and rewrites only those in which a period changes.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if sink.store.has_label(OUTAGES, label):
            return
        outage_samples_df = filter_valid_samples(
            batch_df.filter(col("evse_status") == OUT_OF_SERVICE)
        )
        new_periods_df = checkpoint(
            build_bucketed_periods(outage_samples_df, gap_seconds)
        )
        earliest_end = timestamp_seconds(
            F.min(unix_seconds("first_seen_at")) - gap_seconds
        )
        start_date = new_periods_df.agg(date_of(earliest_end)).first()[0]
        if start_date is None:
            return
        dates = [
            date
            for date in sink.store.dates_written_after(OUTAGES, 0)
            if date >= start_date
        ]
        stored_df = sink.store.read_or_empty(OUTAGES, dates).join(
            new_periods_df, "evse_id", "left_semi"
        )

        merged_df = merge_periods(union_all([stored_df, new_periods_df]), gap_seconds)
        merged_df = merged_df.withColumn("date", date_of(col("last_seen_at")))
        sink.store.merge(
            OUTAGES,
            get_changed_rows(stored_df, merged_df, OUTAGES.key),
            apply_changes,
            label,
        )

    return sink.start(status, process_batch)


def session_starts(status: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append an event for each car arrival. Events are immutable, so late samples are ignored.

    Within a batch, status log rows are ordered by `seq`, and poll rows by capture time, file and
    position. Use `live_arrivals` to account for late polls as well.

    The state is a table of each EVSE's latest sample. Events are written before the state is
    updated, so a replayed batch always reads the state that it needs.
    """
    store = sink.store

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if store.has_label(LATEST_SAMPLES, label):
            return
        result = arrivals.detect_session_starts(
            store.read_or_empty(LATEST_SAMPLES), batch_df
        )
        if not store.has_label(SESSION_STARTS, label):
            store.write(SESSION_STARTS, result.starts, label)
        store.merge(LATEST_SAMPLES, result.newest.filter("is_new"), upsert, label)
        compact(store, SESSION_STARTS, min_folders=STREAM_MIN_FOLDERS)

    return sink.start(status, process_batch)
