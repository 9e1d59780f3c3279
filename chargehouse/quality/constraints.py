"""Count violations of the constraints that a `Table` declares but Parquet cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from chargehouse.concurrency import run_concurrently
from chargehouse.functions.numbers import sum_or_zero
from chargehouse.operators.frames import (
    aggregate_rows,
    prepend_literal_columns,
    union_all,
)
from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.table import Table

VIOLATIONS = Table(
    "constraint_violations",
    "table_name string, rule string, column_name string, violations bigint",
)


def count_violations(
    tables: Sequence[Table], table_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count violating rows per `table_name`, `rule` and `column_name`.

    `table_dfs` must contain `tables` and their parent tables. The tables are checked concurrently.
    """

    def check_table(table: Table) -> DataFrame:
        counts = [_count_key_and_null_violations(table, table_dfs[table])]
        counts += [
            _count_foreign_key_violations(table_dfs[table], parent, table_dfs[parent])
            for parent in table.parents
        ]
        return checkpoint(
            prepend_literal_columns(union_all(counts), table_name=table.name)
        )

    return union_all(
        run_concurrently(table_dfs[tables[0]].sparkSession, check_table, tables)
    )


def _count_key_and_null_violations(table: Table, df: DataFrame) -> DataFrame:
    required_cols = [name for name in table.columns if name not in table.optional]
    counts_per_key = df.groupBy(*table.key).agg(
        count("*").alias("_rows"),
        *(
            count_if(col(name).isNull()).alias(f"_null_{name}")
            for name in required_cols
        ),
    )
    is_invalid_key = col("_rows") > 1
    for name in table.key:
        is_invalid_key |= col(name).isNull()
    rules = [("primary_key", ", ".join(table.key), when(is_invalid_key, col("_rows")))]
    rules += [("not_null", name, col(f"_null_{name}")) for name in required_cols]
    return aggregate_rows(
        counts_per_key,
        (
            {"rule": rule, "column_name": name, "violations": sum_or_zero(n)}
            for rule, name, n in rules
        ),
    )


def _count_foreign_key_violations(
    child_df: DataFrame, parent: Table, parent_df: DataFrame
) -> DataFrame:
    (join_key,) = parent.key
    key_counts = child_df.dropna(subset=[join_key]).groupBy(join_key).count()
    orphan_count_df = key_counts.join(parent_df, join_key, "left_anti").agg(
        sum_or_zero("count").alias("violations")
    )
    return prepend_literal_columns(
        orphan_count_df, rule="foreign_key", column_name=join_key
    )
