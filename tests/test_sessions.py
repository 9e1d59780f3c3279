import random
from collections import Counter
from itertools import groupby, starmap

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chargehouse.lake.tables import EVSE_REGISTER, STATUS_LOG
from chargehouse.operators import arrivals, periods, sessions
from chargehouse.operators.samples import filter_valid_samples
from chargehouse.streaming.status_jobs import LATEST_SAMPLES
from chargehouse.warehouse import legacy, occupancy
from tests.builders import (
    make_date,
    make_df,
    make_datetime,
    make_timestamp_str,
    make_status_rows,
)
from tests.comparing import assert_rows_equal
from tests.plans import plan_of, spy_on_method, shuffled_columns

WORKED_EXAMPLE = make_status_rows(
    ("A", "20221101-235700", "Available"),
    ("A", "20221101-235800", "Occupied"),
    ("A", "20221101-235900", "Occupied"),
    ("A", "20221102-000000", "Occupied"),
    ("A", "20221102-000100", "Available"),
    ("A", "20221102-235900", "Occupied"),
    ("A", "20221103-000000", "Occupied"),
    ("B", "20221101-100000", "Occupied"),
    ("B", "20221101-100100", None),
    ("B", "20221101-100200", "Occupied"),
    ("B", "20221101-100300", "Available"),
    ("B", "20221101-100400", "Occupied"),
)
# Thresholds at which no EVSE is split, one is, or all are split into single samples.
HOT_KEY_THRESHOLDS = [10**6, 100, 1]
# Synthetic data: nulls, empty strings, an invalid timestamp, a late row and every row duplicated.
EDGE_CASE_ROWS = 2 * [
    *make_status_rows(
        ("A", make_timestamp_str(1438), "Occupied"),
        ("A", make_timestamp_str(1439), None),
        ("A", "20221131-000000", "Available"),
        ("A", None, "Available"),
        ("A", make_timestamp_str(1440), "Occupied"),
        ("A", make_timestamp_str(1440), ""),
        ("A", make_timestamp_str(5), "Occupied"),
        ("A", make_timestamp_str(1441), "Occupied"),
        (None, make_timestamp_str(0), "Occupied"),
        ("", make_timestamp_str(0), "Occupied"),
        ("", make_timestamp_str(3000), "Occupied "),
        ("B", make_timestamp_str(0), "Occupied"),
    ),
    {
        "seq": None,
        "evse_id": "B",
        "stamp": make_timestamp_str(0),
        "evse_status": "Occupied",
    },
]


@pytest.fixture(scope="module")
def register(spark):
    power_ratings = [("A", 30.0), ("A", 11.0), ("B", 60.0), ("B", float("nan"))]
    return make_df(
        spark,
        EVSE_REGISTER,
        [{"evse_id": evse, "power_kw": kw} for evse, kw in power_ratings],
    )


@pytest.fixture(scope="module")
def history():
    """Return (seq, EVSE, minute, status) rows, mostly in time order, half for one hot EVSE."""
    rng = random.Random(1)
    return [
        (
            seq - 100,
            rng.choice(["hot", rng.choice("abcde")]),
            (seq // 25 - rng.choice([0, 0, 0, 0, 3])) * 400 + 1440,
            rng.choice(["Occupied", "Occupied", "Occupied", "Available", "Unknown"]),
        )
        for seq in range(600)
    ]


def make_status_log_df(spark, samples):
    rows = [
        (seq, "OP", "Operator", evse, status, make_timestamp_str(minute))
        for seq, evse, minute, status in samples
    ]
    return make_df(spark, STATUS_LOG, rows).repartition(3)


def compute_expected_sessions(samples):
    """Yield (EVSE, session number, samples, previous status, next status) for each session."""
    sorted_samples = sorted(samples, key=lambda row: (row[1], row[2], row[0]))
    for evse, evse_samples in groupby(sorted_samples, key=lambda row: row[1]):
        runs = [list(run) for _, run in groupby(evse_samples, key=lambda row: row[3])]
        statuses = [None, *(run[0][3] for run in runs), None]
        occupied_indices = [
            index for index, run in enumerate(runs) if run[0][3] == "Occupied"
        ]
        for session_no, index in enumerate(occupied_indices, 1):
            yield evse, session_no, runs[index], statuses[index], statuses[index + 2]


def test_daily_fact_matches_worked_example(spark, register):
    usage_df = occupancy.compute_usage_per_day(
        make_df(spark, STATUS_LOG, WORKED_EXAMPLE)
    )
    assert_rows_equal(
        occupancy.daily_fact(usage_df, register),
        [
            ("A", make_date(1), 1, 2, 1.0),
            ("A", make_date(2), 1, 2, 1.0),
            ("A", make_date(3), 0, 1, 0.5),
            ("B", make_date(1), 2, 3, 3.0),
        ],
    )


def test_period_and_sample_length_are_configurable(spark, register):
    usage_df = occupancy.compute_usage_per_day(
        make_df(spark, STATUS_LOG, WORKED_EXAMPLE), sample_minutes=6
    )
    averages_df = occupancy.period_fact(usage_df, register, period_days=4)
    assert_rows_equal(averages_df, [("A", 0.5, 7.5, 3.75), ("B", 0.5, 4.5, 4.5)])


def test_legacy_fact_overcounts_worked_example(spark, register):
    usage_df = legacy.compute_usage_with_legacy_cars(
        make_df(spark, STATUS_LOG, WORKED_EXAMPLE)
    )
    fact_df = legacy.apply_legacy_duplication(occupancy.daily_fact(usage_df, register))
    totals_df = fact_df.agg(
        F.count("*"), F.sum("day_cars"), F.sum("day_occupancy"), F.sum("day_kwh")
    )
    assert_rows_equal(totals_df, [(7, 7, 13, 8.0)])


@pytest.mark.parametrize("hot_rows", HOT_KEY_THRESHOLDS)
def test_slicing_does_not_change_results(spark, history, hot_rows):
    sliced_df = sessions.slice_samples(make_status_log_df(spark, history), hot_rows)
    expected_sessions = list(compute_expected_sessions(history))
    session_counts = Counter(
        (evse, make_datetime(run[0][2]).date())
        for evse, _, run, _, _ in expected_sessions
    )
    occupied_minutes = Counter(
        (row[1], make_datetime(row[2]).date())
        for row in history
        if row[3] == "Occupied"
    )

    assert_rows_equal(
        sessions.compute_daily_usage(sessions.summarize_slices(sliced_df)),
        [(*key, session_counts[key], count) for key, count in occupied_minutes.items()],
    )
    assert_rows_equal(
        sessions.find_session_starts(sliced_df),
        [
            (run[0][0], evse, make_datetime(run[0][2]), prev_status)
            for evse, _, run, prev_status, _ in expected_sessions
        ],
    )
    assert_rows_equal(
        sessions.build_sessions(sliced_df),
        [
            (
                evse,
                session_no,
                make_datetime(run[0][2]),
                make_datetime(run[-1][2]),
                len(run),
                next_status,
            )
            for evse, session_no, run, _, next_status in expected_sessions
        ],
    )


@pytest.mark.parametrize("hot_rows", [10**6, 1])
def test_sessions_handle_edge_cases_and_week_boundaries(spark, hot_rows):
    cross_week_rows = make_status_rows(
        ("C", "20221106-235900", "Occupied"),
        ("C", "20221107-000000", "Occupied"),
        ("C", "20221127-235900", "Occupied"),
        ("C", "20221128-000000", "Unknown"),
        ("C", "20221129-000000", "Available"),
        ("C", "20221231-235900", "Occupied"),
        ("C", "20230101-000000", "Occupied"),
    )
    log_df = make_df(spark, STATUS_LOG, [*EDGE_CASE_ROWS, *cross_week_rows])
    expected = [
        ("A", 1, 5, 1440, 6, ""),
        ("A", 2, 1441, 1441, 2, None),
        ("", 1, 0, 0, 2, "Occupied "),
        ("B", 1, 0, 0, 4, None),
        ("C", 1, 6 * 1440 - 1, 27 * 1440 - 1, 3, "Unknown"),
        ("C", 2, 61 * 1440 - 1, 61 * 1440, 2, None),
    ]
    assert_rows_equal(
        sessions.build_sessions(sessions.slice_samples(log_df, hot_rows)),
        [
            (evse, session_no, make_datetime(start), make_datetime(end), *rest)
            for evse, session_no, start, end, *rest in expected
        ],
    )
    assert_rows_equal(
        sessions.build_sessions(sessions.slice_samples(log_df.limit(0), hot_rows)), []
    )


def test_sessions_are_merged_from_weekly_runs(spark, monkeypatch):
    daily_samples = [(n, "A", n * 1440, "Occupied") for n in range(6, 20)]
    sliced_df = sessions.slice_samples(make_status_log_df(spark, daily_samples))
    checkpoint_counts = spy_on_method(
        monkeypatch, type(sliced_df), "checkpoint", lambda df: df.count()
    )
    assert_rows_equal(
        sessions.build_sessions(sliced_df),
        [("A", 1, make_datetime(8640), make_datetime(27360), 14, None)],
    )
    assert checkpoint_counts == [2]


def test_run_detection_uses_one_shuffle_and_one_sort(spark, history, monkeypatch):
    sliced_df = sessions.slice_samples(
        make_status_log_df(spark, history).localCheckpoint()
    )
    checkpoint_plans = spy_on_method(
        monkeypatch, type(sliced_df), "checkpoint", plan_of
    )
    sessions.build_sessions(sliced_df)
    assert [
        (plan.count("Exchange"), plan.count("Sort [")) for plan in checkpoint_plans
    ] == [(1, 1)]


def test_daily_and_slice_summaries_produce_same_usage(spark, history):
    slice_summaries_df = sessions.summarize_slices(
        sessions.slice_samples(make_status_log_df(spark, history), 20)
    )
    daily_summaries_df = sessions.combine_summaries(
        slice_summaries_df, ["evse_id", "date"]
    )
    assert_rows_equal(
        sessions.compute_daily_usage(daily_summaries_df),
        sessions.compute_daily_usage(slice_summaries_df),
    )


def test_summaries_sample_once_and_avoid_per_row_lambdas_and_windows(
    spark, history, monkeypatch
):
    log_df = make_status_log_df(spark, history)
    sample_calls = spy_on_method(monkeypatch, type(log_df), "sample", id)
    plan = plan_of(
        sessions.summarize_slices(sessions.slice_samples(log_df, hot_rows=20))
    )
    windows = [line for line in plan.splitlines() if "Window " in line]
    assert "lambdafunction" not in plan
    assert not any("seq#" in window for window in windows)
    assert len(sample_calls) == 1


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_summaries_handle_any_number_of_samples_per_day(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: lit(-1).cast("bigint"))
    rng, rows, expected = random.Random(2), [], []
    for size in (1, 2, 61, 62, 63, 64, 65, 300):
        for occupancy_rate in (0, 0.5, 0.9, 1):
            evse, flags = f"{size}-{occupancy_rate}", [
                rng.random() < occupancy_rate for _ in range(size)
            ]
            minutes = sorted(rng.randrange(1440) for _ in flags)
            for index, (minute, flag) in enumerate(zip(minutes, flags), len(rows)):
                rows.append(
                    (
                        index - minute * 10**4,
                        evse,
                        minute,
                        "Occupied" if flag else "Available",
                    )
                )
            run_count = sum(flag for flag, _ in groupby(flags))
            expected.append(
                (
                    evse,
                    make_datetime(0).date(),
                    None,
                    sum(flags),
                    run_count,
                    flags[0],
                    flags[-1],
                )
            )
    rng.shuffle(rows)

    summaries_df = sessions.summarize_slices(
        sessions.slice_samples(make_status_log_df(spark, rows))
    )
    measures = ["n_occupied", "runs", "opens_occupied", "closes_occupied"]
    assert_rows_equal(
        summaries_df.select("evse_id", "date", "slice", *measures), expected
    )


def test_file_rows_sort_after_log_rows_and_are_sliced_by_page_range(spark, history):
    def make_row(seq, evse, minute, status):
        page, position = divmod(seq, 2)
        file_name = f"status_{make_timestamp_str(minute)}_{page * 20:06d}.json"
        arrival_key = (file_name, position) if seq >= 10 else (None, seq)
        return *arrival_key, evse, status, make_timestamp_str(minute)

    schema = (
        "file_name string, seq bigint, evse_id string, evse_status string, stamp string"
    )
    mixed_df = sessions.slice_samples(
        make_df(spark, schema, starmap(make_row, history)), hot_rows=100
    )
    log_only_df = sessions.slice_samples(make_status_log_df(spark, history))
    assert_rows_equal(
        sessions.build_sessions(mixed_df), sessions.build_sessions(log_only_df)
    )
    hot_slices_df = mixed_df.select("slice").dropna()
    assert 0 < hot_slices_df.distinct().count() < hot_slices_df.count() / 2


@pytest.mark.parametrize("seq_step", [1, 1000])
def test_hot_evse_in_single_poll_is_split_into_balanced_slices(spark, seq_step):
    skewed_rows = [
        (n * seq_step, "hot" if n % 3 else f"E{n}", 0, "Occupied") for n in range(3000)
    ]
    sliced_df = sessions.slice_samples(
        make_status_log_df(spark, skewed_rows), hot_rows=100
    )
    slice_sizes = (
        sliced_df.dropna(subset=["slice"]).groupBy("evse_id", "slice").count().collect()
    )
    assert {row["evse_id"] for row in slice_sizes} == {"hot"}
    assert len(slice_sizes) < 100 and max(row["count"] for row in slice_sizes) < 30


def test_slice_boundaries_adapt_to_seq_distribution_per_hot_evse(spark):
    sparse_rows = [(10**6 + n * 10**11, "sparse", 0, "Occupied") for n in range(20_000)]
    burst_rows = [(n, "burst", 0, "Occupied") for n in range(20_000)]
    mixed_rows = [(-(n**3) - 1, "both", 0, "Occupied") for n in range(20_000)]
    sliced_df = sessions.slice_samples(
        make_status_log_df(spark, sparse_rows + burst_rows + mixed_rows), hot_rows=4000
    )
    slice_sizes_df = sliced_df.groupBy("evse_id", "slice").count()
    for _, slice_count, max_size in (
        slice_sizes_df.groupBy("evse_id").agg(F.count("*"), F.max("count")).collect()
    ):
        assert slice_count < 30 and max_size < 2000


@pytest.mark.parametrize("hot_rows", HOT_KEY_THRESHOLDS)
def test_session_starts_in_arrival_order_ignore_late_samples(spark, history, hot_rows):
    expected, state = [], {}
    for seq, evse, minute, status in history:
        latest_minute, prev_status = state.get(evse, (minute, None))
        if minute >= latest_minute:
            state[evse] = minute, status
            if status == "Occupied" != prev_status:
                expected.append((seq, evse, make_datetime(minute)))

    actual, state_df = [], LATEST_SAMPLES.of(spark)
    for batch in (history[:310], history[310:]):
        starts_df, state_df = arrivals.detect_session_starts(
            state_df, make_status_log_df(spark, batch), hot_rows
        )
        actual += starts_df.collect()
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("hot_rows", [10**6, 1])
def test_edge_case_rows_are_applied_after_existing_state(spark, hot_rows):
    state_df = LATEST_SAMPLES.of(
        spark, [("B", make_datetime(0), False), ("C", make_datetime(0), True)]
    )
    result = arrivals.detect_session_starts(
        state_df, make_df(spark, STATUS_LOG, EDGE_CASE_ROWS), hot_rows
    )
    expected_starts = [(0, "A", 1438), (7, "A", 1441), (9, "", 0), (None, "B", 0)]
    expected_state = [
        ("A", 1441, True),
        ("", 3000, False),
        ("B", 0, True),
        ("C", 0, True),
    ]
    assert_rows_equal(
        result.starts,
        [(seq, evse, make_datetime(minute)) for seq, evse, minute in expected_starts],
    )

    empty_batch_result = arrivals.detect_session_starts(
        result.newest, make_df(spark, STATUS_LOG, []), hot_rows
    )
    assert_rows_equal(empty_batch_result.starts, [])
    assert_rows_equal(
        empty_batch_result.newest.select(*LATEST_SAMPLES.columns),
        [
            (evse, make_datetime(minute), occupied)
            for evse, minute, occupied in expected_state
        ],
    )


def test_start_detection_shuffles_required_columns_then_only_latest_sample_per_slice(
    spark, history, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log_df = make_status_log_df(spark, history).localCheckpoint()
    checkpoint_shuffles = spy_on_method(
        monkeypatch, type(log_df), "checkpoint", shuffled_columns
    )
    result = arrivals.detect_session_starts(
        LATEST_SAMPLES.of(spark), log_df, hot_rows=100
    )
    assert checkpoint_shuffles[-1] == [
        {"evse_id", "slice", "sampled_at", "is_new", "occupied", "seq"}
    ]
    assert shuffled_columns(result.starts) == [{"evse_id", "slice", "newest"}]


def test_interval_equal_to_threshold_ends_period_but_is_not_reported_as_gap(spark):
    minutes = [0, 0, 89, 179, 270, 271]
    samples_df = filter_valid_samples(
        make_df(
            spark,
            STATUS_LOG,
            make_status_rows(
                *(("A", make_timestamp_str(minute), "x") for minute in minutes)
            ),
        )
    )
    assert_rows_equal(
        periods.find_gaps(samples_df, 5400),
        [("A", make_datetime(179), make_datetime(270), 5460)],
    )
    assert_rows_equal(
        periods.merge_periods(periods.build_bucketed_periods(samples_df, 5400), 5400),
        [
            ("A", make_datetime(0), make_datetime(89), 3),
            ("A", make_datetime(179), make_datetime(179), 1),
            ("A", make_datetime(270), make_datetime(271), 2),
        ],
    )
