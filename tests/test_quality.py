"""Tests that data quality checks detect injected errors and profiling handles empty tables."""

import math

from pyspark.sql.functions import lit

from chargehouse.quality import profiles
from chargehouse.quality.constraints import count_violations
from chargehouse.storage.table import Table
from tests.builders import make_df
from tests.comparing import assert_rows_equal

EVSE_SCHEMA = "evse_id string, charging_station_id string, canton_abbreviation string"


def test_counts_violating_rows_per_constraint(spark):
    parent = Table("parent", "code string", key=("code",))
    child = Table(
        "child", "id int, code string, note string", ("id",), ("note",), (parent,)
    )
    child_rows = [
        (1, "a", None),
        (1, "A", None),
        (2, "A", None),
        (None, None, None),
        (3, "a", None),
    ]
    dfs_by_table = {
        parent: parent.of(spark, ["a", "a"]),
        child: child.of(spark, child_rows),
    }
    assert_rows_equal(
        count_violations([child], dfs_by_table).drop("table_name"),
        [
            ("primary_key", "id", 3),
            ("not_null", "id", 1),
            ("not_null", "code", 1),
            ("foreign_key", "code", 2),
        ],
    )


def test_duplicate_key_check_distinguishes_null_from_nan(spark):
    rows = [
        (1, math.nan),
        (1, math.nan),
        (2, math.nan),
        (2, None),
        (None, 1.0),
        (None, 1.0),
        (3, 1.0),
    ]
    duplicates_df = profiles.find_duplicate_keys(
        make_df(spark, "id int, power double", rows), "id"
    )
    assert_rows_equal(duplicates_df, [("1", 2, 1), ("2", 2, 2)])


def test_profiles_handle_empty_table(spark):
    empty_df = make_df(spark, "id int, power double", [])
    profile_df = profiles.profile_nulls(empty_df)
    assert_rows_equal(profile_df, [("id", 0, 0, False), ("power", 0, 0, False)])
    assert_rows_equal(
        profiles.count_distinct_values(empty_df),
        [("id", 0, 0, True), ("power", 0, 0, True)],
    )
    assert_rows_equal(
        profiles.describe_measures(empty_df, "id", ["power"]),
        [("power", 0, *[None] * 7)],
    )
    assert profiles.drop_empty_columns_and_incomplete_rows(
        empty_df, profile_df
    ).columns == ["id", "power"]


def test_stddev_of_single_value_is_null(spark):
    single_row_df = spark.range(1).withColumn("power", lit(2.0))
    assert_rows_equal(
        profiles.describe_measures(single_row_df, "id", ["power"]),
        [("power", 1, 2.0, None, *[2.0] * 5)],
    )
