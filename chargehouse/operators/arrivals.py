"""Detect session starts in arrival order, for append-only streams that cannot retract events.

A sample is *late*, and ignored, if one with a later event time has already arrived. The latest
earlier arrival (by event time, then arrival order) is therefore the last on-time sample. It
determines both whether the current sample is late and which sample precedes it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from chargehouse.operators.frames import union_all
from chargehouse.operators.samples import is_occupied, filter_valid_samples
from chargehouse.operators.slicing import HOT_KEY_MIN_ROWS, with_hot_key_bucket
from chargehouse.storage.scratch import checkpoint

_SLICE_KEYS = ["evse_id", "slice"]


class IncrementResult(NamedTuple):
    """The session starts detected in one batch and the state for the next.

    `starts` has `seq`, `evse_id` and `started_at`. `newest` holds the latest sample per EVSE, with
    `is_new` set if it arrived in this batch.
    """

    starts: DataFrame
    newest: DataFrame


def detect_session_starts(
    latest_samples: DataFrame, status_rows: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS
) -> IncrementResult:
    """Find session starts in `status_rows`, given each EVSE's latest sample from earlier batches.

    `latest_samples` has `evse_id`, `sampled_at` and `occupied`. Status log rows arrive in `seq`
    order. In landed poll files `seq` restarts per file, so those rows are ordered by `stamp`,
    `file_name` and `seq`. Hot EVSEs are split into slices, which are scanned independently and then
    joined with the latest sample from the preceding slices.
    """
    arrival_order = (
        ["stamp", "file_name", "seq"] if "file_name" in status_rows.columns else ["seq"]
    )
    sliced = with_hot_key_bucket(
        status_rows, "slice", "evse_id", arrival_order, hot_rows
    )
    new_samples = filter_valid_samples(sliced).select(
        *_SLICE_KEYS,
        "sampled_at",
        lit(True).alias("is_new"),
        is_occupied().alias("occupied"),
        *arrival_order
    )
    # State rows have `is_new` false and a null `slice`, so they sort before all other rows.
    state = latest_samples.withColumn("is_new", lit(False))
    scanned = checkpoint(
        _scan_slices(union_all([new_samples, state]), ["is_new", *arrival_order])
    )

    slice_ends = scanned.filter("ends_slice").select(
        *_SLICE_KEYS,
        "is_new",
        _sample_struct(col("sampled_at"), col("occupied")).alias("newest")
    )
    prior_latest = F.max("newest").over(
        _preceding_rows(Window.partitionBy("evse_id").orderBy("slice"))
    )
    # Safe to broadcast: only hot EVSEs have multiple slices, and their slice count is capped.
    carryover = slice_ends.select(*_SLICE_KEYS, prior_latest.alias("earlier")).filter(
        "earlier IS NOT NULL"
    )
    starts = (
        scanned.filter("is_new")
        .join(broadcast(carryover), _SLICE_KEYS, "left")
        .withColumn("before", greatest("before", "earlier"))
        .filter(_is_session_start())
        .select("seq", "evse_id", col("sampled_at").alias("started_at"))
    )
    next_state = slice_ends.groupBy("evse_id").agg(
        F.max(struct("newest.*", "is_new")).alias("newest")
    )
    return IncrementResult(
        starts, next_state.select("evse_id", "newest.*").drop("slice")
    )


def _scan_slices(samples: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Drop samples that are late within their slice and add the previous sample as `before`.

    Only candidate session starts and the last row of each slice are kept.
    """
    slice_window = Window.partitionBy("slice_hash", *_SLICE_KEYS).orderBy(
        *order_by, "occupied"
    )
    lag_lead_columns = {
        "before_at": lag("sampled_at").over(slice_window),
        "occupied_before": lag("occupied").over(slice_window),
        "ends_slice": lead("occupied").over(slice_window).isNull(),
    }
    previous_at = col("before_at")
    latest_at = col("latest_at")
    previous_sample = when(
        previous_at.isNotNull(), _sample_struct(previous_at, col("occupied_before"))
    )
    is_candidate_start = when(col("slice").isNull(), _is_session_start()).otherwise(
        col("occupied")
    )
    # Hashes do not compress, so compute them after the shuffle.
    return (
        samples.repartition(*_SLICE_KEYS)
        .withColumn("slice_hash", xxhash64(*_SLICE_KEYS))
        .withColumn(
            "latest_at", F.max("sampled_at").over(_preceding_rows(slice_window))
        )
        .filter(latest_at.isNull() | (latest_at <= col("sampled_at")))
        .withColumns(lag_lead_columns)
        .withColumn("before", previous_sample)
        .filter(is_candidate_start | col("ends_slice"))
        .select(
            *_SLICE_KEYS,
            "seq",
            "sampled_at",
            "occupied",
            "is_new",
            "before",
            "ends_slice"
        )
    )


def _sample_struct(sampled_at: Column, occupied: Column) -> Column:
    """Build a sortable struct whose maximum across slices is the latest sample."""
    return struct(sampled_at.alias("sampled_at"), "slice", occupied.alias("occupied"))


def _is_session_start() -> Column:
    previous_sample = col("before")
    follows_idle = (
        previous_sample["sampled_at"] <= col("sampled_at")
    ) & ~previous_sample["occupied"]
    return col("occupied") & (previous_sample.isNull() | follows_idle)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
