"""Helpers for samples: status log rows that record an EVSE's status at a point in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, struct

from chargehouse.codes import OCCUPIED
from chargehouse.functions.stamps import TimestampParts, parse_timestamp_digits


def filter_valid_samples(status_log: DataFrame) -> DataFrame:
    """Keep rows with an EVSE id, a status and a valid timestamp; add `sampled_at` and `date`."""
    return with_sample_time(
        status_log.filter("evse_id IS NOT NULL AND evse_status IS NOT NULL")
    )


def with_sample_time(df: DataFrame) -> DataFrame:
    """Parse `stamp` into `sampled_at` and `date`, dropping rows where it is invalid."""
    timestamp_parts = TimestampParts(col("_stamp"))
    # Exploding a one-element array stops Catalyst from inlining the cast into every predicate.
    digits = explode(array(parse_timestamp_digits(col("stamp"))))
    return (
        df.withColumn("_stamp", digits)
        .filter(timestamp_parts.is_valid)
        .withColumns({"sampled_at": timestamp_parts.time, "date": timestamp_parts.date})
        .drop("_stamp")
    )


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the columns that break ties between status rows with the same timestamp.

    For rows ingested from the landing zone, `seq` is the position within `file_name`. Rows that
    were logged directly have no file name and sort first.
    """
    return ["file_name", "seq"] if "file_name" in df.columns else ["seq"]


def arrival_sort_key(df: DataFrame) -> Column:
    """Combine the columns from `get_arrival_columns` into a single sort key."""
    first_col, *other_cols = get_arrival_columns(df)
    return struct(first_col, *other_cols) if other_cols else col(first_col)


def is_occupied(status_col: str = "evse_status") -> Column:
    """Return true if the status is exactly `Occupied`, and false otherwise, including for null."""
    return col(status_col).eqNullSafe(OCCUPIED)


def filter_occupied_samples(status_log: DataFrame) -> DataFrame:
    return filter_valid_samples(status_log.filter(is_occupied()))


def count_samples(status_log: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `n_samples` and `n_occupied` per EVSE and `group_cols`.

    Jobs aggregate before joining, so an EVSE with a very large number of samples contributes only
    a few rows to the join.
    """
    grouped = filter_valid_samples(status_log).groupBy("evse_id", *group_cols)
    return grouped.agg(
        count("*").alias("n_samples"), count_if(is_occupied()).alias("n_occupied")
    )
