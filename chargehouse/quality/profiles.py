"""Generic table profiling. Each profile scans its table once, regardless of the column count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    stddev_samp,
    struct,
)

from chargehouse.functions.numbers import without_nan
from chargehouse.operators.frames import (
    aggregate_rows,
    prepend_literal_columns,
    union_all,
)
from chargehouse.operators.ordering import (
    compute_exact_quantiles,
    with_group_row_number,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_COLUMN_KEY = ["table_name", "column_name"]


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count rows and non-null, non-NaN values per column, and flag columns with missing values."""

    def count_non_missing(name: str, dtype: str) -> Column:
        return count(without_nan(col(name)) if dtype in ("float", "double") else name)

    counts = aggregate_rows(
        df,
        (
            {
                "column_name": name,
                "n_rows": count("*"),
                "n_filled": count_non_missing(name, dtype),
            }
            for name, dtype in df.dtypes
        ),
    )
    return counts.withColumn("any_missing", col("n_filled") < col("n_rows"))


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of each column, and flag candidate keys."""
    counts = aggregate_rows(
        df,
        (
            {
                "column_name": name,
                "n_rows": count("*"),
                "n_distinct": count_distinct(name),
            }
            for name in df.columns
        ),
    )
    return counts.withColumn("is_unique", col("n_distinct") == col("n_rows"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find keys with multiple rows. `n_versions` is 1 for exact duplicates, more for conflicts."""
    distinct_rows = (
        df.dropna(subset=[key]).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    key_counts = distinct_rows.groupBy(col(key).cast("string").alias("key_value")).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    return key_counts.filter(col("n_rows") > 1)


def compute_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each value per table and column, ranked by frequency."""
    order_by = [desc("n_rows"), "value_text"]
    return with_group_row_number(
        _count_column_values(tables).drop("number"),
        "frequency_rank",
        _COLUMN_KEY,
        order_by,
    )


def list_distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List distinct values per table and column in ascending order; integers sort numerically."""
    ranked_df = with_group_row_number(
        _count_column_values(tables),
        "sort_position",
        _COLUMN_KEY,
        ["number", "value_text"],
    )
    return ranked_df.drop("number", "n_rows")


def describe_measures(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per measure."""
    stats = aggregate_rows(
        df,
        (
            {
                "measure_name": name,
                "n_values": count(name),
                "mean_value": avg(name),
                "std_value": stddev_samp(name),
                "min_value": F.min(name),
                "max_value": F.max(name),
            }
            for name in measures
        ),
    )
    unpivoted_df = df.unpivot(key, list(measures), "measure_name", "value")
    quartiles = compute_exact_quantiles(
        unpivoted_df, "measure_name", "value", key, QUARTILES
    )
    *leading_cols, max_col = stats.columns
    return stats.join(quartiles, "measure_name", "left").select(
        *leading_cols, *QUARTILES, max_col
    )


def drop_empty_columns_and_incomplete_rows(
    df: DataFrame, null_profile: DataFrame
) -> DataFrame:
    """Drop the columns that `profile_nulls` reports as empty, then any rows with missing values."""
    empty_columns_df = null_profile.filter(col("any_missing") & (col("n_filled") == 0))
    pruned_df = df.drop(*(row["column_name"] for row in empty_columns_df.collect()))
    return pruned_df.dropna()


def _count_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    def build_value_struct(name: str, dtype: str) -> Column:
        numeric_value = col(name) if dtype in ("int", "bigint") else lit(None)
        return struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("value_text"),
            numeric_value.cast("bigint").alias("number"),
        )

    def count_values(df: DataFrame) -> DataFrame:
        unpivoted_df = df.select(
            inline(
                array(*(build_value_struct(name, dtype) for name, dtype in df.dtypes))
            )
        )
        non_null_df = unpivoted_df.dropna(subset=["value_text"])
        return non_null_df.groupBy(*unpivoted_df.columns).agg(
            count("*").alias("n_rows")
        )

    return union_all(
        prepend_literal_columns(count_values(df), table_name=name)
        for name, df in tables.items()
    )
