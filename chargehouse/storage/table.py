"""Table definitions."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, pmod, xxhash64

from chargehouse.functions.stamps import date_of


class WriteMode(Enum):
    """How a write handles a table's existing rows."""

    REPLACE = auto()
    REPLACE_DATES = auto()
    REPLACE_BUCKETS = auto()
    APPEND = auto()


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints.

    `schema` is a flat DDL string such as `"id bigint, name string"`. `key` is the primary key,
    `optional` lists the nullable columns, and each table in `parents` is referenced by a foreign
    key named after its primary key. Parquet enforces none of these; `quality.constraints` counts
    violations. `buckets` is the number of hash buckets for a `REPLACE_BUCKETS` table. A table with
    no `date` column can be partitioned by the date of the timestamp column named in `dated_by`.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()
    refresh: WriteMode = WriteMode.REPLACE
    buckets: int = 16
    dated_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def partitioned_by(self) -> str | None:
        """The partition column: `bucket`, `date` for incremental tables with a date, or None."""
        if self.refresh is WriteMode.REPLACE_BUCKETS:
            return "bucket"
        has_date = "date" in self.types or self.dated_by
        return "date" if has_date and self.refresh is not WriteMode.REPLACE else None

    def partition(self) -> Column:
        """Return the expression for a row's partition value: its date or hash bucket."""
        if self.partitioned_by == "bucket":
            return pmod(xxhash64(*self.key), lit(self.buckets))
        return date_of(col(self.dated_by)) if self.dated_by else col("date")

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the schema's columns by name and cast them to their declared types."""
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(*cast_exprs, *extra_cols)

    def of(self, spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
        """Create a small DataFrame from a single plan literal, so no Python worker is needed."""
        records = [dict(zip(self.columns, row, strict=True)) for row in rows]
        records_json = json.dumps(records, default=str)
        return spark.tvf.inline(
            from_json(lit(records_json), f"array<struct<{self.schema}>>")
        )
