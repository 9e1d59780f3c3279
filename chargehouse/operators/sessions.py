"""Sessionization: a charging session is a run of consecutive `Occupied` samples of one EVSE.

Only a status change ends a session; day boundaries and polling gaps do not. Detecting runs requires
each EVSE's samples in order, but the data can be heavily skewed towards one id (such as a
placeholder). To avoid sorting an EVSE's full history in a single task:

1. Samples are split into *slices*, contiguous time ranges of one EVSE's history. A slice is one
   day, or a bounded part of a day for a hot EVSE.
2. Each slice is sorted and summarised independently. This is the only shuffle of all samples.
3. The summaries, one row per slice, are used to merge runs that cross slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    struct,
    substring,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from chargehouse.functions.stamps import SECONDS_PER_DAY
from chargehouse.operators.samples import (
    get_arrival_columns,
    is_occupied,
    filter_valid_samples,
)
from chargehouse.operators.slicing import HOT_KEY_MIN_ROWS, with_hot_key_bucket
from chargehouse.storage.scratch import checkpoint

_SLICE_KEY = ["evse_id", "date", "slice"]
# Spark's sort compares a short key prefix before falling back to full rows, and EVSE ids share
# their prefix. A leading hash column lets the prefix resolve most comparisons.
_SLICE_PARTITION_COLS = ["slice_hash", *_SLICE_KEY]
# A bigint with this many bits can be doubled without overflow.
_WORD_BITS = 62


def slice_samples(status_log: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Return valid samples with the `slice` column that the other functions here require.

    `slice` is null unless the EVSE has roughly `hot_rows` rows or more and at least one oversized
    day. Slice numbers follow the sample order. The threshold does not affect results.
    """
    # Valid timestamp strings sort chronologically and start with the date.
    order_cols = ["stamp", *get_arrival_columns(status_log)]
    day = substring("stamp", 1, len("yyyyMMdd"))
    sliced = with_hot_key_bucket(
        status_log, "slice", "evse_id", order_cols, hot_rows, day
    )
    return _with_slice_hash(filter_valid_samples(sliced))


def summarize_slices(sliced: DataFrame) -> DataFrame:
    """Return one *summary* row per slice.

    A summary describes a range of consecutive samples in isolation: the number of occupied samples
    (`n_occupied`), the number of `runs`, and whether the first sample (`opens_occupied`) and the
    last sample (`closes_occupied`) are occupied.
    """
    present = col("present")
    occupied = col("occupied")
    # In this subtraction each occupied sample clears the next sample's bit. Only samples without an
    # occupied predecessor keep their bit, and the result is negative if the last one is occupied.
    start_mask = present - 2 * occupied
    word_summaries = _with_slice_hash(_pack_sample_bitmaps(sliced)).select(
        *_SLICE_PARTITION_COLS,
        "word",
        bit_count(occupied).alias("n_occupied"),
        bit_count(occupied.bitwiseAND(start_mask)).alias("runs"),
        (occupied.bitwiseAND(-present) != 0).alias("opens_occupied"),
        (start_mask < 0).alias("closes_occupied"),
    )
    return combine_summaries(word_summaries, _SLICE_PARTITION_COLS).drop("slice_hash")


def combine_summaries(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge consecutive summaries into one per group, such as per EVSE and date or per EVSE."""
    opens_occupied = col("opens_occupied")
    closes_occupied = col("closes_occupied")
    return (
        _with_run_boundaries(summaries, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_occupied").alias("n_occupied"),
            F.sum("new_runs").alias("runs"),
            bool_or(opens_occupied & col("is_first")).alias("opens_occupied"),
            bool_or(closes_occupied & col("is_last")).alias("closes_occupied"),
        )
    )


def compute_daily_usage(summaries: DataFrame, sample_minutes: int = 1) -> DataFrame:
    """Count sessions started (`day_cars`) and occupied minutes (`day_occupancy`) per EVSE and date.

    Accepts slice-level or daily summaries. Idle days are omitted, and `day_cars` is 0 on days that
    only continue an earlier session. Each occupied sample counts as `sample_minutes` minutes.
    """
    return (
        _with_run_boundaries(summaries, ["evse_id"])
        .filter(col("n_occupied") > 0)
        .groupBy("evse_id", "date")
        .agg(
            F.sum("new_runs").alias("day_cars"),
            (F.sum("n_occupied") * sample_minutes).alias("day_occupancy"),
        )
    )


def find_session_starts(sliced: DataFrame) -> DataFrame:
    """Return the samples at which an EVSE becomes occupied, along with the previous status."""
    return _find_starts(sliced, ["evse_id"]).select(
        "seq", "evse_id", "started_at", "previous_status"
    )


def find_intraday_starts(sliced: DataFrame) -> DataFrame:
    """Return session starts whose previous sample is on the same day, keeping all columns."""
    return _find_starts(sliced, ["evse_id", "date"]).dropna(subset=["previous_status"])


def compute_daily_min_max(sliced: DataFrame, value: Column) -> DataFrame:
    """Return the minimum and maximum `value` per EVSE and date as `first` and `last`.

    Spark uses sort-based aggregation for strings and structs. Aggregating per slice moves that sort
    out of the scan stage, where a few megabytes of Parquet can hold millions of samples.
    """
    by_slice = sliced.repartition(*_SLICE_KEY).groupBy(*_SLICE_PARTITION_COLS)
    slice_min_max = by_slice.agg(
        F.min(value).alias("first"), F.max(value).alias("last")
    )
    by_day = slice_min_max.groupBy("evse_id", "date")
    return by_day.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def build_sessions(sliced: DataFrame, sample_minutes: int = 1) -> DataFrame:
    """Return one row per session, numbered per EVSE, with its times, minutes and ending status."""
    # Each slice adds a summary and partial runs to the shuffle, and sessions need no daily split,
    # so use weekly slices here. Hot EVSEs keep their bucket boundaries.
    weekly = sliced.withColumn("date", trunc("date", "week"))
    # `slice` is part of the join key, and nulls would never match.
    runs = checkpoint(_aggregate_slice_runs(weekly).fillna({"slice": 0}))
    summaries = runs.groupBy(*_SLICE_KEY).agg(
        F.max("run_no").alias("runs"),
        bool_or("opens_occupied").alias("opens_occupied"),
        bool_or("closes_occupied").alias("closes_occupied"),
    )
    cumulative_runs = F.sum("new_runs").over(
        Window.partitionBy("evse_id").orderBy("date", "slice")
    )
    offsets = _with_run_boundaries(summaries, ["evse_id"]).select(
        *_SLICE_KEY, (cumulative_runs - col("runs")).alias("offset")
    )
    session_no = col("offset") + col("run_no")
    numbered = runs.join(offsets, _SLICE_KEY).withColumn("session_no", session_no)

    # Only runs at slice boundaries need merging. All other runs are already complete sessions.
    is_boundary_run = (
        (col("run_no") == 0) | col("opens_occupied") | col("closes_occupied")
    )
    end_marker = when(col("ended_by").isNotNull(), struct("date", "slice", "ended_by"))
    merged = (
        numbered.filter(is_boundary_run)
        .groupBy("evse_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("n_occupied").alias("n_occupied"),
            F.min(end_marker)["ended_by"].alias("ended_by"),
        )
        .filter(col("n_occupied") > 0)
    )
    sessions = merged.unionByName(
        numbered.filter(~is_boundary_run).select(*merged.columns)
    )
    minutes = (col("n_occupied") * sample_minutes).alias("occupied_minutes")
    return sessions.select(
        "evse_id", "session_no", "started_at", "last_seen_at", minutes, "ended_by"
    )


def _with_slice_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("slice_hash", xxhash64(*_SLICE_KEY))


def _pack_sample_bitmaps(sliced: DataFrame) -> DataFrame:
    """Pack each slice's samples into bitmaps, one row per `word`, earliest in the lowest bit.

    `present` has a bit set for each sample, and `occupied` for each occupied sample. Adjacent
    samples can then be compared with bit arithmetic, which is much cheaper than a window over all
    samples. Bitmaps may have gaps, so slices interleaved by a hash collision are still correct.
    """
    # Hashes compress poorly, so recompute them after the shuffle instead of shuffling them.
    repartitioned = sliced.withColumn("occupied", is_occupied()).repartition(
        *_SLICE_KEY
    )
    # With hash and time packed into one key, the sort compares full rows only for same-second ties.
    second_of_day = pmod(unix_seconds("sampled_at"), SECONDS_PER_DAY)
    sort_key = shiftleft("slice_hash", SECONDS_PER_DAY.bit_length()).bitwiseOR(
        second_of_day
    )
    sample_bit = expr(f"shiftleft(1L, int(serial % {_WORD_BITS}))")
    return (
        _with_slice_hash(repartitioned)
        .withColumn("place", sort_key)
        .sortWithinPartitions("place", *get_arrival_columns(sliced))
        .withColumn("serial", monotonically_increasing_id())
        .groupBy(*_SLICE_KEY, expr(f"serial div {_WORD_BITS}").alias("word"))
        .agg(
            bit_or(sample_bit).alias("present"),
            bit_or(when(col("occupied"), sample_bit).otherwise(0)).alias("occupied"),
        )
    )


def _find_starts(sliced: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    slice_window = _slice_window(sliced)
    is_start = is_occupied() & ~is_occupied("previous_status")
    is_interior = col("previous_status").isNotNull() & col("has_next")
    # The first and last samples of an EVSE's slices share one window partition (null `lane`), so
    # `lag` can cross slice boundaries. Interior samples already have their previous status and stay
    # partitioned by slice.
    boundary_window = Window.partitionBy(*partition_cols, "lane").orderBy(
        *_order(sliced)
    )
    previous_status = coalesce(
        "previous_status", lag("evse_status").over(boundary_window)
    )
    window_cols = {
        "previous_status": lag("evse_status").over(slice_window),
        "has_next": lead("seq").over(slice_window).isNotNull(),
    }
    return (
        sliced.withColumns(window_cols)
        .filter(is_start | ~is_interior)
        .withColumn("lane", when(is_interior, col("slice_hash")))
        .withColumn("previous_status", previous_status)
        .filter(is_start)
        .withColumnRenamed("sampled_at", "started_at")
    )


def _aggregate_slice_runs(sliced: DataFrame) -> DataFrame:
    """Return one row per slice and run. Run 0 is a slice's idle prefix, which may end a session."""
    slice_window = _slice_window(sliced)
    occupied = is_occupied()
    position = col("position")
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first = position == 1
    is_run_start = occupied & ~is_occupied("previous_status")
    is_run_end = occupied & ~is_occupied("next_status")

    def value_at_run_end(column: str) -> Column:
        # Only boundary rows remain after filtering, so a run ends in its start row or the next row.
        return when(is_run_end, col(column)).when(
            occupied, lead(column).over(slice_window)
        )

    window_cols = {
        "position": row_number().over(slice_window).cast("bigint"),
        "previous_status": lag("evse_status").over(slice_window),
        "next_status": lead("evse_status").over(slice_window),
    }
    run_cols = {
        "run_no": count_if(is_run_start).over(cumulative_window),
        "started_at": when(occupied, col("sampled_at")),
        "last_seen_at": value_at_run_end("sampled_at"),
        "ended_by": when(occupied, value_at_run_end("next_status")).otherwise(
            col("evse_status")
        ),
        "n_occupied": when(
            occupied, value_at_run_end("position") - position + 1
        ).otherwise(0),
        "opens_occupied": occupied & is_first,
    }
    projected = sliced.select(
        *_SLICE_KEY, "sampled_at", "evse_status", *get_arrival_columns(sliced)
    )
    # Hashes compress poorly, so repartition by the slice hash without shuffling it as a column.
    repartitioned = _with_slice_hash(projected.repartition(xxhash64(*_SLICE_KEY)))
    return (
        repartitioned.withColumns(window_cols)
        .filter(is_first | is_run_start | is_run_end)
        .withColumns(run_cols)
        .filter(is_first | is_run_start)
        .select(
            *_SLICE_KEY, *run_cols, col("ended_by").isNull().alias("closes_occupied")
        )
    )


def _with_run_boundaries(
    summaries: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add `is_first`, `is_last` and `new_runs`, which excludes a run continued from earlier."""
    order_cols = [
        column for column in ("date", "slice", "word") if column in summaries.columns
    ]
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    previous_closes_occupied = lag("closes_occupied").over(window)
    is_continuation = col("opens_occupied") & previous_closes_occupied.eqNullSafe(True)
    return summaries.withColumns(
        {
            "new_runs": col("runs") - is_continuation.cast("int"),
            "is_first": previous_closes_occupied.isNull(),
            "is_last": lead("opens_occupied").over(window).isNull(),
        }
    )


def _slice_window(sliced: DataFrame) -> WindowSpec:
    return Window.partitionBy(*_SLICE_PARTITION_COLS).orderBy(*_order(sliced))


def _order(df: DataFrame) -> list[str]:
    return ["sampled_at", *get_arrival_columns(df)]
