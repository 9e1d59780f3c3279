"""Gaps-and-islands operations on each EVSE's time series.

A *period* is a row of `evse_id`, `first_seen_at`, `last_seen_at` and `n_samples`. Samples are
pre-aggregated to one period per time bucket, so window partition sizes depend on the time range
rather than the number of samples.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from chargehouse.functions.stamps import seconds_between, time_bucket

# Polling runs at least hourly, so a longer gap indicates a missed poll.
MAX_GAP_SECONDS = 5400


def build_bucketed_periods(samples: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one period per EVSE and time bucket. No bucket can contain a gap of `gap_seconds`."""
    bucket = time_bucket(col("sampled_at"), gap_seconds).alias("bucket")
    periods = samples.groupBy("evse_id", bucket).agg(
        F.min("sampled_at").alias("first_seen_at"),
        F.max("sampled_at").alias("last_seen_at"),
        count("*").alias("n_samples"),
    )
    return periods.drop("bucket")


def merge_periods(periods: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each EVSE's periods that overlap or are less than `gap_seconds` apart."""
    period_no = count_if(col("gap_seconds") >= gap_seconds).over(_evse_time_window())
    merged = (
        _with_gap_seconds(periods)
        .withColumn("period_no", period_no)
        .groupBy("evse_id", "period_no")
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("n_samples").alias("n_samples"),
        )
    )
    return merged.drop("period_no")


def find_gaps(samples: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return the gaps between consecutive samples of an EVSE that exceed `threshold_seconds`."""
    return (
        _with_gap_seconds(build_bucketed_periods(samples, threshold_seconds))
        .filter(col("gap_seconds") > threshold_seconds)
        .select(
            "evse_id", "gap_start", col("first_seen_at").alias("gap_end"), "gap_seconds"
        )
    )


def _with_gap_seconds(periods: DataFrame) -> DataFrame:
    preceding_window = _evse_time_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_seconds = seconds_between(col("gap_start"), col("first_seen_at"))
    with_start = periods.withColumn(
        "gap_start", F.max("last_seen_at").over(preceding_window)
    )
    return with_start.withColumn("gap_seconds", gap_seconds)


def _evse_time_window() -> WindowSpec:
    return Window.partitionBy("evse_id").orderBy("first_seen_at")
