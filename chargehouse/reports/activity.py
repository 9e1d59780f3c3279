"""Charger occupancy reports computed directly from the status samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    when,
    xxhash64,
)

from chargehouse.codes import AVAILABLE, OCCUPIED, OUT_OF_SERVICE
from chargehouse.columns import CANTON, STATION_ID
from chargehouse.functions.lookups import region_of
from chargehouse.functions.numbers import sum_or_zero
from chargehouse.functions.stamps import SECONDS_PER_DAY, hour_of_day, time_bucket
from chargehouse.operators.frames import sum_columns, union_all
from chargehouse.operators.periods import MAX_GAP_SECONDS
from chargehouse.operators.samples import (
    arrival_sort_key,
    is_occupied,
    filter_occupied_samples,
    count_samples,
    filter_valid_samples,
)
from chargehouse.operators.slicing import HOT_KEY_MIN_ROWS, has_hot_key
from chargehouse.storage.scratch import checkpoint

# The feed is polled once a minute. Used only for partition sizing; it does not affect results.
_POLLS_PER_DAY = 24 * 60


def compute_occupancy_by_area(status_log: DataFrame, evses: DataFrame) -> DataFrame:
    """Compute the share of occupied samples at canton, region and country level."""
    grouping_id = F.grouping_id()
    area_totals = (
        count_samples(status_log)
        .join(evses, "evse_id")
        .withColumn("region_name", coalesce(region_of(col(CANTON)), lit("unknown")))
        .rollup("region_name", CANTON)
        .agg(
            when(grouping_id == 0, "canton")
            .when(grouping_id == 1, "region")
            .otherwise("country")
            .alias("area_level"),
            count("*").alias("n_evses"),
            *sum_columns("n_samples", "n_occupied"),
        )
    )
    area = coalesce(CANTON, "region_name", lit("CH")).alias("area")
    return area_totals.select(
        "area_level", area, "n_evses", "n_samples", "n_occupied", _occupancy_rate()
    )


def compute_hourly_profile(status_log: DataFrame, evses: DataFrame) -> DataFrame:
    """Compute occupancy per canton, weekday (1 is Monday) and hour.

    Unknown EVSEs are grouped under a null canton.
    """
    weekday = (F.weekday("date") + 1).alias("weekday")
    hour = hour_of_day(col("sampled_at")).alias("hour_of_day")
    return (
        count_samples(status_log, weekday, hour)
        .join(evses, "evse_id", "left")
        .groupBy(CANTON, "weekday", "hour_of_day")
        .agg(*sum_columns("n_samples", "n_occupied"))
        .select("*", _occupancy_rate())
    )


def compute_station_saturation(
    status_log: DataFrame, evses: DataFrame, hot_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Compute how often all reporting EVSEs of a station were occupied at the same time.

    Frequent saturation suggests that the station needs more EVSEs. If a poll has several samples
    for an EVSE, the last to arrive is used. `hot_rows` only affects partitioning, not the result.
    """
    # Use a sort-merge join: the mapping grows with the register, and the states are already sorted.
    evse_stations = _map_evses_to_stations(evses).hint("merge")
    # Partition by station and day, since an EVSE's states compress well when stored together.
    # Stations large enough to make that a hot key are partitioned by poll instead.
    is_large_station = col("n_evses") * _POLLS_PER_DAY >= hot_rows
    epoch_second = unix_seconds("sampled_at")
    bucket = when(is_large_station, epoch_second).otherwise(
        time_bucket(col("sampled_at"), SECONDS_PER_DAY)
    )
    # Repartition first: a station's EVSEs span partitions, so partial aggregation would save little.
    station_polls = (
        _get_poll_states_by_evse(status_log, hot_rows)
        .join(evse_stations, "evse_id")
        .select(
            "station_no", bucket.alias("span"), "occupied", epoch_second.alias("second")
        )
        .repartition("station_no", "span")
        .groupBy("station_no", "span", "second")
        .agg(
            count_if("occupied").alias("n_occupied"),
            bool_and("occupied").alias("is_full"),
        )
    )
    station_stats = station_polls.groupBy("station_no").agg(
        count("*").alias("n_polls"),
        F.max("n_occupied").alias("peak_occupied"),
        count_if("is_full").alias("full_polls"),
    )
    station_sizes = evse_stations.select("station_no", STATION_ID, "n_evses").distinct()
    report = station_sizes.join(station_stats, "station_no").drop("station_no")
    return report.withColumn("full_share", col("full_polls") / col("n_polls"))


def compute_elapsed_occupancy(
    status_log: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute occupied and observed minutes per EVSE and day from the time between samples.

    The daily fact table counts each sample as one minute, which assumes one poll per minute. Here
    a status lasts until the EVSE's next sample, and gaps longer than `max_gap_seconds` are treated
    as unobserved. Intervals that cross midnight are split between the days.
    """
    start, end = col("start"), col("end")
    evse_window = Window.partitionBy(xxhash64("evse_id"), "evse_id").orderBy(
        "sampled_at"
    )
    epoch_days = sequence(
        floor(start / SECONDS_PER_DAY), floor((end - 1) / SECONDS_PER_DAY)
    )
    day_start = col("day") * SECONDS_PER_DAY
    overlap_seconds = least(end, day_start + SECONDS_PER_DAY) - greatest(
        start, day_start
    )
    return (
        _get_poll_states(status_log)
        .withColumn("start", unix_seconds("sampled_at"))
        .withColumn("end", lead(start).over(evse_window))
        .filter(end - start <= max_gap_seconds)
        .withColumn("day", explode(epoch_days))
        .groupBy("evse_id", date_from_unix_date(col("day").cast("int")).alias("date"))
        .agg(
            (F.sum(overlap_seconds) / 60).alias("observed_minutes"),
            (sum_or_zero(when(col("occupied"), overlap_seconds)) / 60).alias(
                "occupied_minutes"
            ),
        )
        .withColumn("occupancy_rate", col("occupied_minutes") / col("observed_minutes"))
    )


def compute_daily_peak_load(status_log: DataFrame, evses: DataFrame) -> DataFrame:
    """Compute the peak concurrent load per canton and day, and the earliest time it occurred."""
    occupied_samples = (
        filter_occupied_samples(status_log)
        .select("evse_id", "date", "sampled_at")
        .distinct()
    )
    loads = (
        occupied_samples.join(evses, "evse_id")
        .groupBy(CANTON, "date", col("sampled_at").alias("peak_at"))
        .agg(sum_or_zero("power").alias("peak_kw"), count("*").alias("n_charging"))
    )
    peak_sort_key = struct(-col("peak_kw"), "peak_at", "peak_kw", "n_charging")
    peaks = loads.groupBy(CANTON, "date").agg(F.min(peak_sort_key).alias("peak"))
    return peaks.select(
        CANTON, "date", "peak.peak_at", "peak.peak_kw", "peak.n_charging"
    )


def compute_operator_availability(status_log: DataFrame) -> DataFrame:
    """Count available, occupied, out-of-service and other samples per operator and day."""
    status_by_column = {
        "n_available": AVAILABLE,
        "n_occupied": OCCUPIED,
        "n_out_of_service": OUT_OF_SERVICE,
    }
    status = col("evse_status")
    evse_daily_counts = (
        filter_valid_samples(status_log)
        .groupBy("operator_id", "date", "evse_id")
        .agg(
            count("*").alias("n_samples"),
            *(
                count_if(status == value).alias(name)
                for name, value in status_by_column.items()
            ),
            count_if(~status.isin(*status_by_column.values())).alias("n_other"),
        )
    )
    operator_daily_counts = evse_daily_counts.groupBy("operator_id", "date").agg(
        count("*").alias("n_evses"),
        *sum_columns("n_samples", *status_by_column, "n_other"),
    )
    n_working = col("n_available") + col("n_occupied")
    return operator_daily_counts.withColumn(
        "working_share", n_working / col("n_samples")
    )


def active_evses(status_log: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate each operator's distinct occupied EVSEs, per day and overall (with a null date).

    Theta sketches are exact up to 2 ** `lg_nom_entries` EVSEs and have a standard error of
    2 ** (-`lg_nom_entries` / 2) beyond that. Only sketches are shuffled, and the overall estimate
    comes from the union of the daily sketches.
    """
    # Hash the id first, because theta sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("evse_id"), lg_nom_entries)
    daily_sketches = (
        filter_occupied_samples(status_log)
        .groupBy("operator_id", "date")
        .agg(count("*").alias("occupied_minutes"), sketch.alias("sketch"))
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries))
    grouped = daily_sketches.groupingSets(
        [["operator_id", "date"], ["operator_id"]], "operator_id", "date"
    )
    return grouped.agg(*sum_columns("occupied_minutes"), estimate.alias("active_evses"))


def _map_evses_to_stations(evses: DataFrame) -> DataFrame:
    """Return EVSEs that have a station, with its `n_evses` and a compact surrogate key `station_no`.

    The surrogate keys depend on partitioning, so the result is checkpointed to keep them stable.
    """
    station_window = Window.partitionBy(STATION_ID)
    numbered_evses = evses.dropna(subset=[STATION_ID]).withColumn(
        "row_no", monotonically_increasing_id()
    )
    return checkpoint(
        numbered_evses.select(
            "evse_id",
            STATION_ID,
            F.min("row_no").over(station_window).alias("station_no"),
            count("*").over(station_window).alias("n_evses"),
        )
    )


def _get_poll_states(status_log: DataFrame) -> DataFrame:
    """Return the `occupied` flag per EVSE and poll, taken from the last sample to arrive."""
    valid_samples = filter_valid_samples(status_log)
    occupied = max_by(is_occupied(), arrival_sort_key(valid_samples)).alias("occupied")
    return valid_samples.groupBy("evse_id", "sampled_at").agg(occupied)


def _get_poll_states_by_evse(status_log: DataFrame, hot_rows: int) -> DataFrame:
    """Like `_get_poll_states`, but partitioned and sorted by EVSE to avoid a shuffle in later joins.

    Hot EVSEs are pre-aggregated to one row per poll, so no single task gets all their samples.
    """
    is_hot = has_hot_key(status_log, "evse_id", hot_rows)
    arrival_key = arrival_sort_key(status_log)
    # Match `max_by`: a sample with a null sort key yields no state.
    occupied = when(arrival_key.isNotNull(), is_occupied())
    non_hot_samples = filter_valid_samples(status_log.filter(~is_hot)).select(
        "evse_id",
        "sampled_at",
        occupied.alias("occupied"),
        arrival_key.alias("arrival"),
    )
    evse_window = Window.partitionBy("evse_id").orderBy("sampled_at", "arrival")
    return (
        union_all([non_hot_samples, _get_poll_states(status_log.filter(is_hot))])
        .withColumn("next_at", lead("sampled_at").over(evse_window))
        .filter(~col("next_at").eqNullSafe(col("sampled_at")))
        .select("evse_id", "sampled_at", "occupied")
    )


def _occupancy_rate() -> Column:
    return (col("n_occupied") / col("n_samples")).alias("occupancy_rate")
