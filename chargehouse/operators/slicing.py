"""Range bucketing that splits the rows of hot keys into ordered buckets of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from chargehouse.operators.ordering import with_global_row_number
from chargehouse.storage.scratch import checkpoint

# A key is hot if it has at least this many rows.
HOT_KEY_MIN_ROWS = 100_000

_BUCKETS_PER_HOT_KEY = 4
_SAMPLES_PER_BUCKET = 25
_MAX_HOT_KEYS = 5000
_MAX_BOUNDARIES = 2**16


def with_hot_key_bucket(
    rows: DataFrame,
    output_col: str,
    key: str,
    order_by: Sequence[str],
    hot_rows: int = HOT_KEY_MIN_ROWS,
    split_by: Column | None = None,
) -> DataFrame:
    """Add a bucket index that splits each hot key into ranges of `order_by`; null for other keys.

    Unlike a random salt, the index preserves order and can be used in window functions. Boundaries
    are quantiles of a sample of each key's rows, so regardless of their distribution a bucket holds
    about a quarter of `hot_rows`, or 1/65,536 of all hot-key rows if that is larger. A key is not
    bucketed if `split_by`, which the caller already partitions by, makes its groups small enough.

    Sampling only affects how the work is partitioned; every row is still processed.
    """
    bucket_size = hot_rows / _BUCKETS_PER_HOT_KEY
    sort_key = struct(key, *order_by)
    split_col = (lit(True) if split_by is None else split_by).alias("_split")
    sample = _sample_rows(rows, bucket_size).select(key, *order_by, split_col).cache()
    try:
        hot_keys = _estimate_hot_keys(sample, key, col("_split"), bucket_size)
        if not hot_keys:
            return rows.withColumn(output_col, lit(None).cast("int"))
        is_hot = col(key).isin([row[key] for row in hot_keys])
        effective_bucket_size = max(
            bucket_size, sum(row.rows for row in hot_keys) / _MAX_BOUNDARIES, 1
        )
        sort_keys = sample.filter(is_hot).select(sort_key.alias("place"))
        boundaries = _compute_range_boundaries(
            sort_keys, round(effective_bucket_size * _get_sample_fraction(bucket_size))
        )
    finally:
        sample.unpersist()
    return _with_bucket_index(rows, output_col, when(is_hot, sort_key), boundaries)


def has_hot_key(rows: DataFrame, key: str, hot_rows: int = HOT_KEY_MIN_ROWS) -> Column:
    """Return a non-null flag for keys with at least `hot_rows` rows, estimated from a sample."""
    bucket_size = hot_rows / _BUCKETS_PER_HOT_KEY
    hot_keys = _estimate_hot_keys(
        _sample_rows(rows, bucket_size), key, lit(True), bucket_size
    )
    return col(key).isNotNull() & col(key).isin([row[key] for row in hot_keys])


def _get_sample_fraction(bucket_size: float) -> float:
    return min(1.0, _SAMPLES_PER_BUCKET / bucket_size)


def _sample_rows(rows: DataFrame, bucket_size: float) -> DataFrame:
    return rows.sample(_get_sample_fraction(bucket_size), seed=0)


def _estimate_hot_keys(
    sample: DataFrame, key: str, split_by: Column, bucket_size: float
) -> list[Row]:
    """Return the keys that need bucketing with their estimated `rows`, largest group first."""
    return (
        sample.dropna(subset=[key])
        .groupBy(key, split_by)
        .agg((count("*") / _get_sample_fraction(bucket_size)).alias("split_rows"))
        .groupBy(key)
        .agg(F.sum("split_rows").alias("rows"), F.max("split_rows").alias("largest"))
        .filter(
            (col("rows") >= _BUCKETS_PER_HOT_KEY * bucket_size)
            & (col("largest") > bucket_size)
        )
        .orderBy(desc("largest"))
        .take(_MAX_HOT_KEYS)
    )


def _compute_range_boundaries(sort_keys: DataFrame, step: int) -> list[str]:
    """Return every `step`-th value of the `place` column as JSON, in ascending order."""
    boundaries = with_global_row_number(sort_keys, "rank", ["place"]).filter(
        col("rank") % step == 0
    )
    ranked = boundaries.select("rank", to_json("place")).take(2 * _MAX_BOUNDARIES)
    return [boundary_json for _, boundary_json in sorted(ranked)]


def _with_bucket_index(
    rows: DataFrame, output_col: str, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add the number of `boundaries` less than or equal to `sort_key`; null if the key is null.

    This is a binary search unrolled into one projection per step. A loop in a higher-order function
    would be interpreted and would prevent whole-stage codegen of the scan and downstream operators.
    """
    indexed = rows.withColumn("_place", sort_key)
    array_type = ArrayType(indexed.schema["_place"].dataType)
    sort_key = col("_place")
    bucket_index = col(output_col)
    indexed = indexed.withColumn(output_col, when(sort_key.isNotNull(), 0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[2**power - 1 :: 2 * 2**power])}]"), array_type
        )
        in_upper_half = (get(midpoints, bucket_index) <= sort_key).eqNullSafe(True)
        indexed = indexed.withColumn(
            output_col, bucket_index * 2 + in_upper_half.cast("int")
        )
    # Exploding a one-element array stops Catalyst from inlining all steps into a downstream filter.
    return indexed.drop("_place").withColumn(output_col, explode(array(bucket_index)))
