"""Incrementally build a table of car arrivals from polls, correcting it for late-arriving data.

Polls are appended to the status history, and only the dates with new rows are reprocessed.
Whether a day's first sample is an arrival depends on the EVSE's last status on its previous day
with data, which may be much earlier. An auxiliary table therefore stores the first sample and the
last status per EVSE and day to resolve those cases.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct
from pyspark.sql.streaming import StreamingQuery

from chargehouse.lake.loads import STATUS_HISTORY, append_status_polls
from chargehouse.operators import sessions
from chargehouse.operators.frames import union_all
from chargehouse.operators.samples import is_occupied
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.store import TableStore, collect_partition_values
from chargehouse.storage.table import WriteMode, Table
from chargehouse.streaming.sinks import StreamSink

ARRIVALS = Table(
    "live_arrivals",
    """evse_id string, file_name string, started_at timestamp, previous_status string, date date,
    opens_day boolean""",
    refresh=WriteMode.REPLACE_DATES,
)
DAY_BOUNDARIES = Table(
    "live_day_edges",
    """evse_id string, date date, file_name string, started_at timestamp, evse_status string,
    closing_status string""",
    key=("evse_id", "date"),
    refresh=WriteMode.REPLACE_DATES,
)


def track_arrivals(files: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Keep `ARRIVALS` in sync with the session starts of all polls, regardless of ingest order."""

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        append_status_polls(batch_df, sink.store)
        update_arrivals(sink.store)

    return sink.start(files, process_batch)


def update_arrivals(store: TableStore) -> None:
    """Update `ARRIVALS` from new status history. Its label is the last history version processed."""
    history_version = store.last_edition(STATUS_HISTORY)
    updated_dates = store.dates_written_after(
        STATUS_HISTORY, int(store.label(ARRIVALS) or 0)
    )
    if not updated_dates:
        return
    sliced_df = sessions.slice_samples(store.read(STATUS_HISTORY, updated_dates))
    store.write(DAY_BOUNDARIES, _compute_day_boundaries(sliced_df))
    day_starts_df = checkpoint(
        _find_day_start_arrivals(store.read(DAY_BOUNDARIES), min(updated_dates))
    )

    later_dates = [
        day
        for day in store.dates_written_after(STATUS_HISTORY, 0)
        if day > min(updated_dates)
    ]
    affected_dates = _find_changed_dates(
        store, day_starts_df, sorted(set(later_dates) - set(updated_dates))
    )
    intraday_df = sessions.find_intraday_starts(sliced_df)
    arrival_dfs = [
        intraday_df.withColumn("opens_day", lit(False)),
        store.read_or_empty(ARRIVALS, affected_dates).filter(~col("opens_day")),
        day_starts_df.filter(col("date").isin(*updated_dates, *affected_dates)),
    ]
    arrivals_df = union_all(map(ARRIVALS.conform, arrival_dfs))
    store.write(
        ARRIVALS,
        arrivals_df,
        str(history_version),
        clear=[*updated_dates, *affected_dates],
    )


def _compute_day_boundaries(sliced_df: DataFrame) -> DataFrame:
    sample = struct(
        col("sampled_at").alias("started_at"), "file_name", "seq", "evse_status"
    )
    boundaries_df = sessions.compute_daily_min_max(sliced_df, sample)
    closing_status = col("last.evse_status").alias("closing_status")
    return boundaries_df.select(*DAY_BOUNDARIES.key, "first.*", closing_status)


def _find_day_start_arrivals(
    boundaries_df: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Return each day's first samples that are arrivals, from `start_date` onward.

    The lookback only needs each EVSE's latest day before `start_date`.
    """
    is_recent = col("date") >= start_date
    last_day = F.max(struct("date", "closing_status")).alias("last")
    lookback_df = (
        boundaries_df.filter(~is_recent)
        .groupBy("evse_id")
        .agg(last_day)
        .select("evse_id", "last.*")
    )
    previous_status = lag("closing_status").over(
        Window.partitionBy("evse_id").orderBy("date")
    )
    return ARRIVALS.conform(
        union_all([boundaries_df.filter(is_recent), lookback_df])
        .withColumns({"previous_status": previous_status, "opens_day": lit(True)})
        .filter(is_occupied() & ~is_occupied("previous_status"))
    )


def _find_changed_dates(
    store: TableStore, day_starts_df: DataFrame, dates: list[datetime.date]
) -> list[datetime.date]:
    if not dates:
        return []
    stored_df = store.read_or_empty(ARRIVALS, dates).filter("opens_day")
    combined_df = stored_df.unionByName(day_starts_df.filter(col("date").isin(*dates)))
    return collect_partition_values(
        combined_df.groupBy(*combined_df.columns).count().filter("count = 1"), "date"
    )
