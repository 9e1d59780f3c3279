import json
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from chargehouse.operators import changes, ordering, screening
from tests.builders import make_df
from tests.comparing import assert_rows_equal

# Disable AQE coalescing so that small shuffles span multiple partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_data(spark):
    rng = random.Random(2)
    rows = [
        (
            key,
            rng.choice(["big", "big", "big", "small", None]),
            rng.choice([1.0, rng.random()]),
        )
        for key in range(500)
    ]
    return rows, make_df(spark, "key int, part string, value double", rows).repartition(
        5
    )


def test_global_row_number_is_consecutive_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    rows, df = make_skewed_data(spark)
    numbered_df = ordering.with_global_row_number(
        df, "place", [desc("value"), "key"], start=10
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(expected, 10)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert (
        ordering.with_global_row_number(
            make_df(spark, "key int", []), "place", ["key"]
        ).collect()
        == []
    )


def test_group_row_number_matches_window_function(spark, settings):
    settings(NO_COALESCE_CONF)
    _, df = make_skewed_data(spark)
    expected_rank = F.row_number().over(
        Window.partitionBy("part").orderBy("value", "key")
    )
    ranked_df = ordering.with_group_row_number(df, "rank", ["part"], ["value", "key"])
    assert_rows_equal(ranked_df, df.withColumn("rank", expected_rank))


def test_quantiles_are_exact(spark, settings):
    settings(NO_COALESCE_CONF)
    rows, df = make_skewed_data(spark)
    probabilities = {"least": 0.0, "low": 0.137, "quarter": 0.25, "most": 1.0}

    def compute_expected_quantiles(group_key):
        group_values = [value for _, group, value in rows if group == group_key]
        return (
            group_key,
            *np.quantile(group_values, list(probabilities.values())).tolist(),
        )

    quantiles_df = ordering.compute_exact_quantiles(
        df, "part", "value", "key", probabilities
    )
    assert_rows_equal(
        quantiles_df,
        [compute_expected_quantiles("big"), compute_expected_quantiles("small")],
    )


def test_validation_deduplicates_rows_and_rejects_key_conflicts(spark):
    rows = [
        *[("copied", None, 1)] * 3,
        ("disputed", "a", 1),
        ("disputed", None, 1),
        ("outvoted", "a", 1),
        ("outvoted", "b", -1),
        ("unsized", "a", None),
        (None, "a", 1),
    ]
    source_df = screening.with_raw_record(
        make_df(spark, "key string, name string, size int", rows)
    )
    rules = {"no key": col("key").isNotNull(), "no size": col("size") > 0}
    validated_df = screening.validate_and_deduplicate(
        source_df, "key", ["key", "name"], rules
    )

    assert_rows_equal(
        screening.filter_accepted(validated_df), [("copied", None), ("outvoted", "a")]
    )
    expected_reasons = [
        (screening.KEY_CONFLICT_REASON, 2),
        ("no size", 2),
        ("no key", 1),
    ]
    assert_rows_equal(screening.count_reject_reasons(validated_df), expected_reasons)
    record = (
        screening.rejected(validated_df)
        .filter("key = 'outvoted'")
        .first()[screening.REJECTED_RECORD_COL]
    )
    assert json.loads(record) == {"key": "outvoted", "name": "b", "size": -1}


def test_applying_snapshot_diff_reproduces_new_snapshot(spark):
    old_df = make_df(
        spark, "key int, name string", [(1, None), (2, "a"), (3, "a"), (4, "a")]
    )
    new_df = make_df(
        spark, "key int, name string", [(1, None), (2, None), (3, "a "), (5, None)]
    )
    changes_df = changes.compare_snapshots(old_df, new_df, ["key"])
    assert_rows_equal(
        changes_df,
        [
            (1, None, "unchanged"),
            (2, None, "updated"),
            (3, "a ", "updated"),
            (4, "a", "deleted"),
            (5, None, "inserted"),
        ],
    )
    assert_rows_equal(changes.apply_changes(old_df, changes_df, ["key"]), new_df)
