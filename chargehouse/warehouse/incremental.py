"""Incrementally refresh stored warehouse tables without a full rebuild."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from chargehouse.concurrency import run_concurrently
from chargehouse.lake.loads import STATUS_HISTORY
from chargehouse.lake.reader import Lake
from chargehouse.lake.tables import EVSE_REGISTER, STATION_LOCATIONS, STATUS_LOG
from chargehouse.operators import sessions
from chargehouse.operators.changes import (
    apply_changes,
    compare_snapshots,
    get_changed_rows,
)
from chargehouse.operators.frames import union_all
from chargehouse.operators.screening import filter_accepted, rejected
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.store import TableStore
from chargehouse.warehouse import build, dimensions, occupancy
from chargehouse.warehouse.tables import (
    DAILY_FACT,
    DAY_SUMMARIES,
    EVSE_CHANGES,
    EVSES,
    LOCATIONS,
    POSTAL_CODES,
)

# The daily fact measures that new polls can change directly.
COUNT_COLS = ("day_cars", "day_occupancy")


def refresh_warehouse(lake: Lake, warehouse: TableStore) -> None:
    """Bring the EVSEs, their locations and the daily fact up to date with the lake.

    Up-to-date tables are skipped, so the job is idempotent and can be resumed at any point.
    """

    def refresh_evses() -> None:
        if not warehouse.has_label(EVSES, label := lake.fingerprint([EVSE_REGISTER])):
            upsert_register(lake.read(EVSE_REGISTER), warehouse, label)

    def refresh_locations() -> None:
        if not warehouse.has_label(
            LOCATIONS, label := lake.fingerprint([STATION_LOCATIONS])
        ):
            build.build_tables(lake, warehouse, [LOCATIONS], label)

    steps = [
        refresh_evses,
        refresh_locations,
        partial(refresh_daily_fact, lake, warehouse),
    ]
    run_concurrently(lake.spark, lambda step: step(), steps)
    warehouse.repoint([EVSES, LOCATIONS, DAILY_FACT])


def refresh_daily_fact(lake: Lake, warehouse: TableStore) -> None:
    """Merge new polls, including late-arriving ones, and register changes into the daily fact.

    An intermediate table holds one summary per EVSE and day. Only dates with new polls are read and
    re-aggregated, and the effect on sessions on later dates is derived from the summaries. A
    register change affects all dates and is applied to the summaries without reading raw samples.
    Only date partitions with inserted, updated or deleted fact rows are rewritten.

    Each table's label records the lake state that it reflects and is committed atomically with its
    rows, so the job is safe to rerun after an interruption at any point.
    """
    history_version = lake.store.last_edition(STATUS_HISTORY)
    log_fingerprint = lake.delivery_fingerprint(STATUS_LOG)
    fact_fingerprint = f"{log_fingerprint}.{lake.fingerprint([EVSE_REGISTER])}"

    stale_dates = _find_stale_dates(
        lake, warehouse.label(DAY_SUMMARIES), log_fingerprint
    )
    if stale_dates != []:
        summaries_df = _build_daily_summaries(lake.status_log(stale_dates))
        warehouse.write(
            DAY_SUMMARIES,
            summaries_df,
            f"{log_fingerprint}@{history_version}",
            whole=stale_dates is None,
        )

    stale_dates = _find_stale_dates(lake, warehouse.label(DAILY_FACT), fact_fingerprint)
    if stale_dates != []:
        start_date = min(stale_dates or [datetime.date.min])
        usage_df = _compute_usage_since(warehouse.read(DAY_SUMMARIES), start_date)
        recomputed_df = occupancy.daily_fact(usage_df, lake.read(EVSE_REGISTER))
        stored_df = warehouse.read_or_empty(DAILY_FACT).filter(
            col("date") >= str(start_date)
        )
        changes_df = get_changed_rows(stored_df, recomputed_df, DAILY_FACT.key)
        warehouse.merge(
            DAILY_FACT,
            changes_df,
            apply_changes,
            f"{fact_fingerprint}@{history_version}",
        )


def upsert_register(
    register_df: DataFrame, warehouse: TableStore, label: str = ""
) -> DataFrame:
    """Sync the stored EVSE dimension with a new snapshot of the register.

    Returns every EVSE in either snapshot with its `merge_action`. This change set is stored first,
    and the dimension is then replaced atomically, so a failure never leaves it partially updated.
    """
    validated_df = checkpoint(
        dimensions.evses(register_df, warehouse.read(POSTAL_CODES))
    )
    stored_df = warehouse.read_or_empty(EVSES)
    warehouse.write(
        EVSE_CHANGES,
        compare_snapshots(stored_df, filter_accepted(validated_df), EVSES.key),
    )
    changes_df = warehouse.read(EVSE_CHANGES)
    merged_df = apply_changes(stored_df, changes_df, EVSES.key)
    warehouse.write(EVSES, union_all([merged_df, rejected(validated_df)]), label)
    return changes_df


def _find_stale_dates(
    lake: Lake, label: str | None, fingerprint: str
) -> list[datetime.date] | None:
    """Return the dates with unprocessed polls, or None (full refresh) if the fingerprint changed."""
    recorded_fingerprint, _, history_version = (label or "").rpartition("@")
    if recorded_fingerprint != fingerprint:
        return None
    return lake.store.dates_written_after(STATUS_HISTORY, int(history_version))


def _build_daily_summaries(status_log_df: DataFrame) -> DataFrame:
    slice_summaries_df = sessions.summarize_slices(
        sessions.slice_samples(status_log_df)
    )
    return sessions.combine_summaries(slice_summaries_df, DAY_SUMMARIES.key)


def _compute_usage_since(
    summaries_df: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Compute daily usage from `start_date` onward.

    The lookback only needs each EVSE's latest day before `start_date`.
    """
    is_recent = col("date") >= str(start_date)
    lookback_df = (
        summaries_df.filter(~is_recent)
        .groupBy("evse_id")
        .agg(
            F.max("date").alias("date"),
            max_by("closes_occupied", "date").alias("closes_occupied"),
        )
    )
    return sessions.compute_daily_usage(
        union_all([summaries_df.filter(is_recent), lookback_df])
    )
