"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Union as a balanced tree so Spark does not re-analyse a growing plan for every DataFrame.
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Add string literal columns before the existing columns."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def count_rows_per_frame(
    dfs_by_name: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return one row per DataFrame, with its name in `name_column` and its `row_count`."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in dfs_by_name.items()
    )


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Compute one row per spec in one pass. Specs map column names to aggregates or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row_spec.items()))
        for row_spec in row_specs
    ]
    return df.agg(array(*structs).alias("results")).select(inline("results"))
