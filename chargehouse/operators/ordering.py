"""Row numbering and exact quantiles without sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from chargehouse.operators.skew import join_skewed
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.table import Table

_PARTITION_OFFSETS = Table("shifts", "_partition int, _shift bigint")


def with_global_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. The result is sorted by `order_by`.

    Rows are range-partitioned, sorted and numbered within each partition, then shifted by an offset
    computed from the partition row counts. If `num_partitions` is not set, Spark chooses the number
    of partitions.
    """
    if num_partitions:
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    id_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_df.withColumns(id_cols))
    stats_df = indexed.groupBy("_partition").agg(F.min("_serial"), count("*"))
    partition_stats = sorted(stats_df.collect())
    starts = accumulate((size for _, _, size in partition_stats), initial=start)
    offsets = [
        (partition_id, first - min_id)
        for (partition_id, min_id, _), first in zip(partition_stats, starts)
    ]
    with_offsets = indexed.join(
        broadcast(_PARTITION_OFFSETS.of(df.sparkSession, offsets)), "_partition"
    )
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number` but for groups of any size."""
    numbered = with_global_row_number(
        df, output_col, [*group_cols, *order_by]
    ).withColumn("_group", struct(*group_cols))
    group_starts = numbered.groupBy("_group").agg(F.min(output_col).alias("_first"))
    rank = (col(output_col) - col("_first") + 1).cast("int")
    return join_skewed(numbered, group_starts, "_group").select(
        *df.columns, rank.alias(output_col)
    )


def compute_equal_width_ranges(
    df: DataFrame, value: Column, num_ranges: int
) -> list[tuple[int, int]]:
    """Return up to `num_ranges` equal-width, inclusive ranges covering the integer `value`."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(value), F.max(value)).first()
    )
    boundaries = {
        min_value + (max_value - min_value + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    }
    return [
        (start, next_start - 1) for start, next_start in pairwise(sorted(boundaries))
    ]


def compute_exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    tiebreak_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the named quantiles of `value_col`, linearly interpolated.

    Uses a distributed ranking because Spark's `percentile` collects all values of a group in one
    task. `tiebreak_col` lets the sort spread equal values across partitions.
    """
    non_null = df.select(group_col, value_col, tiebreak_col).dropna(
        subset=[group_col, value_col]
    )
    numbered = with_global_row_number(
        non_null, "_position", [group_col, value_col, tiebreak_col]
    )
    group_stats = numbered.groupBy(group_col).agg(
        F.min("_position").alias("_first"), count("*").alias("_n")
    )
    rank = col("_position") - col("_first")

    def interpolate_quantile(probability: float) -> Column:
        target_rank = probability * (col("_n") - 1)
        lower = F.max(when(rank == floor(target_rank), col(value_col)))
        upper = F.max(when(rank == ceil(target_rank), col(value_col)))
        return lower + (upper - lower) * F.max(target_rank - floor(target_rank))

    quantile_cols = [
        interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        join_skewed(numbered, group_stats, group_col)
        .groupBy(group_col)
        .agg(*quantile_cols)
    )
