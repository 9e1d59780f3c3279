"""Utilities for handling data skew and sizing partitions."""

from pyspark.sql import DataFrame

# A task can sort or group this many narrow rows in a few hundred megabytes.
TASK_ROWS = 2_000_000


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed, at least one per core. `df` should be cheap to count.

    Spark sizes tasks by compressed bytes, a poor proxy for the row count of repetitive sample data.
    """
    return max(
        -(-df.count() // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer partitions than cores, to parallelise costly work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def join_skewed(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, but an aggregate would reuse its own partitioning. The rebalance hint adds the shuffle
    that enables the skew join optimisation.
    """
    return df.join(agg_df.hint("rebalance"), on, how)
