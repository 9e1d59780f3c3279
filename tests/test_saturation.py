"""Tests for station saturation: per-poll sample deduplication and shuffle behaviour."""

import pytest
from pyspark.sql.functions import spark_partition_id

from chargehouse.lake.tables import STATUS_LOG
from chargehouse.plans import charging
from chargehouse.reports import activity
from tests.builders import make_df, make_timestamp_str, make_status_rows
from tests.comparing import assert_rows_equal
from tests.plans import plan_of, spy_on_method, shuffled_columns

# Thresholds at which no EVSE, one EVSE or every EVSE is treated as a hot key.
HOT_KEY_THRESHOLDS = [10**6, 12, 1]


@pytest.fixture(scope="module")
def evses(spark):
    rows = [
        ("A", "S"),
        ("B", "S"),
        ("silent", "S"),
        ("", "T"),
        ("C", None),
        (None, "T"),
    ]
    return make_df(
        spark, "evse_id string, charging_station_id string", rows + 2 * [("D", "U")]
    )


@pytest.mark.parametrize("hot_rows", HOT_KEY_THRESHOLDS)
def test_uses_last_valid_sample_per_poll(spark, evses, hot_rows):
    # Synthetic data: conflicts, nulls, empty strings, an invalid timestamp and every row duplicated.
    rows = make_status_rows(
        ("A", make_timestamp_str(0), "Available"),
        ("A", make_timestamp_str(1), "Occupied"),
        ("B", make_timestamp_str(0), "Occupied"),
        ("B", make_timestamp_str(1), "Occupied"),
        ("A", make_timestamp_str(0), "Occupied"),
        ("A", make_timestamp_str(0), None),
        ("A", make_timestamp_str(1), ""),
        ("A", "20221131-000000", "Occupied"),
        ("A", None, "Occupied"),
        ("", make_timestamp_str(0), "occupied"),
        ("C", make_timestamp_str(0), "Occupied"),
        ("D", make_timestamp_str(0), "Occupied"),
        ("unregistered", make_timestamp_str(0), "Occupied"),
        (None, make_timestamp_str(0), "Occupied"),
    )
    without_seq = [("B", 0, "Available"), ("B", 2, "Occupied")]
    rows += [
        {"evse_id": evse, "stamp": make_timestamp_str(minute), "evse_status": status}
        for evse, minute, status in without_seq
    ]
    assert_rows_equal(
        activity.compute_station_saturation(
            make_df(spark, STATUS_LOG, 2 * rows), evses, hot_rows
        ),
        [("S", 3, 3, 2, 1, 1 / 3), ("T", 2, 1, 0, 0, 0.0), ("U", 2, 1, 2, 1, 1.0)],
    )
    assert_rows_equal(
        activity.compute_station_saturation(
            make_df(spark, STATUS_LOG, []), evses, hot_rows
        ),
        [],
    )


@pytest.mark.parametrize("hot_rows", [10**6, 1])
def test_latest_file_takes_precedence_over_earlier_files_and_log_rows(
    spark, evses, hot_rows
):
    schema = (
        "file_name string, seq bigint, evse_status string, evse_id string, stamp string"
    )
    rows = [
        (None, 9, "Available"),
        ("page_1", 0, "Occupied"),
        ("page_0", 5, "Available"),
    ]
    log_df = make_df(
        spark, schema, [(*row, "A", make_timestamp_str(0)) for row in rows]
    )
    assert_rows_equal(
        activity.compute_station_saturation(log_df, evses, hot_rows),
        [("S", 3, 1, 1, 1, 1.0)],
    )


def test_samples_are_shuffled_once_by_evse_and_once_by_station(
    spark, tiny_data, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = shuffled_columns(charging.station_saturation(spark, tiny_data))
    assert [columns for columns in shuffles if columns & {"sampled_at", "second"}] == [
        {"evse_id", "sampled_at", "occupied", "arrival"},
        {"station_no", "span", "second", "occupied"},
    ]


@pytest.mark.parametrize("hot_rows", [10**6, 4000, 1])
def test_aggregates_polls_across_days_for_small_and_large_stations(
    spark, evses, hot_rows
):
    timestamps = [
        "19691231-235959",
        "19700101-000000",
        make_timestamp_str(1439),
        make_timestamp_str(1440),
        "99991231-235959",
    ]
    rows = [
        (evse, timestamp, "Occupied") for evse in ("A", "") for timestamp in timestamps
    ]
    rows += [
        ("B", make_timestamp_str(1439), "Available"),
        ("B", make_timestamp_str(1440), "Occupied"),
    ]
    assert_rows_equal(
        activity.compute_station_saturation(
            make_df(spark, STATUS_LOG, make_status_rows(*rows)), evses, hot_rows
        ),
        [("S", 3, 5, 2, 4, 0.8), ("T", 2, 5, 1, 5, 1.0)],
    )


@pytest.mark.parametrize(("hot_rows", "is_spread"), [(10**6, False), (1000, True)])
def test_daily_samples_are_split_across_partitions_only_for_large_stations(
    spark, evses, settings, monkeypatch, hot_rows, is_spread
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    log_df = make_df(
        spark,
        STATUS_LOG,
        make_status_rows(
            *(("A", make_timestamp_str(n), "Occupied") for n in range(50))
        ),
    )
    group_by_inputs = spy_on_method(monkeypatch, type(log_df), "groupBy", lambda df: df)
    assert_rows_equal(
        activity.compute_station_saturation(log_df, evses, hot_rows),
        [("S", 3, 50, 1, 50, 1.0)],
    )
    [states_df] = [
        df for df in group_by_inputs if {"span", "occupied"} <= set(df.columns)
    ]
    assert (states_df.select(spark_partition_id()).distinct().count() > 1) == is_spread


def test_evse_station_mapping_is_not_broadcast_despite_small_size_estimate(
    spark, tiny_data
):
    assert "Broadcast" not in plan_of(charging.station_saturation(spark, tiny_data))


def test_hot_evse_is_partially_aggregated_before_shuffle(spark, evses):
    skewed_df = make_df(
        spark,
        STATUS_LOG,
        make_status_rows(*200 * [("A", make_timestamp_str(0), "Occupied")]),
    )
    assert "partial_max_by" in plan_of(
        activity.compute_station_saturation(skewed_df, evses, hot_rows=100)
    )
