"""Compare and merge two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from chargehouse.operators.frames import sum_columns

MERGE_ACTION = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def compare_snapshots(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per key in either snapshot, with its `merge_action` and latest values.

    A row is updated if any of `tracked_columns` (default: all non-key columns) differs. The
    comparison is null-safe.
    """
    value_columns = [column for column in old.columns if column not in key]
    before, after = col("before"), col("after")
    joined = old.select(*key, struct(*value_columns).alias("before")).join(
        new.select(*key, struct(*value_columns).alias("after")), list(key), "full"
    )
    old_values, new_values = (
        struct(*(side[name] for name in tracked_columns or value_columns))
        for side in (before, after)
    )
    action = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(old_values != new_values, UPDATED)
        .otherwise(UNCHANGED)
    )
    latest = joined.select(
        *key, coalesce(after, before).alias("newest"), action.alias(MERGE_ACTION)
    )
    return latest.select(*key, "newest.*", MERGE_ACTION)


def get_changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserted, updated and deleted rows from `compare_snapshots`."""
    return compare_snapshots(old, new, key).filter(col(MERGE_ACTION) != UNCHANGED)


def upsert(stored: DataFrame, changed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `changed` into `stored`, replacing rows with matching keys and inserting the rest."""
    unchanged = stored.join(changed, list(key), "left_anti")
    return unchanged.unionByName(changed.select(*stored.columns))


def add_up(stored: DataFrame, more: DataFrame, key: Sequence[str]) -> DataFrame:
    """Union `stored` and `more`, then sum every non-key column per key."""
    value_columns = [column for column in stored.columns if column not in key]
    return stored.unionByName(more).groupBy(*key).agg(*sum_columns(*value_columns))


def apply_changes(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the inserts, updates and deletes from `compare_snapshots` to `stored`."""
    deletes = changes.filter(col(MERGE_ACTION) == DELETED)
    upserts = changes.filter(col(MERGE_ACTION).isin(INSERTED, UPDATED))
    return upsert(stored.join(deletes, list(key), "left_anti"), upserts, key)
