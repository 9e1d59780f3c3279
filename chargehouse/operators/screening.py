"""Row-level validation that separates valid rows from rows to quarantine.

A *screened* DataFrame contains both. `reject_reason` is null for valid rows. For rejected rows it
describes the failure, and `rejected_record` holds the raw input as a string.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, when

from chargehouse.operators.frames import union_all
from chargehouse.operators.skew import join_skewed

REJECT_REASON_COL = "reject_reason"
REJECTED_RECORD_COL = "rejected_record"
KEY_CONFLICT_REASON = "conflicting rows share the key"


def filter_accepted(screened: DataFrame) -> DataFrame:
    return screened.filter(col(REJECT_REASON_COL).isNull()).drop(
        REJECT_REASON_COL, REJECTED_RECORD_COL
    )


def rejected(screened: DataFrame) -> DataFrame:
    return screened.filter(col(REJECT_REASON_COL).isNotNull())


def count_reject_reasons(screened: DataFrame) -> DataFrame:
    """Count the rejected rows per reason as `n_rows`."""
    return rejected(screened).groupBy(REJECT_REASON_COL).agg(count("*").alias("n_rows"))


def first_failure_reason(rules: Mapping[str, Column]) -> Column:
    """Return the reason for the first rule that is false or null, or null if all rules pass."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def with_raw_record(df: DataFrame) -> DataFrame:
    """Add a JSON copy of each row, in case it is rejected after it has been transformed."""
    return df.withColumn(REJECTED_RECORD_COL, to_json(struct("*")))


def mark_rejected(df: DataFrame, reason: str) -> DataFrame:
    """Mark all rows as rejected."""
    return with_raw_record(df).withColumn(REJECT_REASON_COL, lit(reason))


def validate_and_deduplicate(
    df: DataFrame, key: str, columns: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Validate and deduplicate dimension rows. Apply `with_raw_record` to the input first.

    Rows that fail a rule are rejected, and the rest are deduplicated on `columns`. If rows share a
    key but differ in value, all are rejected because there is no way to tell which is correct.
    Comparing the minimum and maximum row per key detects conflicts in one partial aggregation,
    however many rows the key has.
    """
    validated = df.select(
        *columns,
        first_failure_reason(rules).alias(REJECT_REASON_COL),
        REJECTED_RECORD_COL
    )
    valid = validated.filter(col(REJECT_REASON_COL).isNull())
    row_struct = struct(*columns)
    min_max = valid.groupBy(key).agg(
        F.min(row_struct).alias("low"), F.max(row_struct).alias("high")
    )
    is_consistent = col("low") == col("high")

    conflicting_keys = min_max.filter(~is_consistent).select(
        key, lit(KEY_CONFLICT_REASON).alias("_dispute")
    )
    flagged = join_skewed(validated, conflicting_keys, key, "left")
    invalid = rejected(
        flagged.withColumn(
            REJECT_REASON_COL, coalesce(REJECT_REASON_COL, "_dispute")
        ).drop("_dispute")
    )
    return union_all([min_max.filter(is_consistent).select("low.*"), invalid])
