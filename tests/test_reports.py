"""Tests for report behaviour the SQL comparisons miss: row order, parameters and approximations."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from chargehouse.lake.tables import STATUS_LOG
from chargehouse.plans import charging, geography, sql
from chargehouse.reports import activity, energy, roads, usage
from chargehouse.warehouse import tables
from tests.builders import make_date, make_df, make_timestamp_str, make_status_rows
from tests.comparing import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        ("a", make_date(1), 2, 5, 2.5),
        ("b", make_date(2), 0, 7, 3.5),
        ("c", make_date(1), 1, 9, None),
        ("orphan", make_date(1), 1, 1, 100.0),
    ]
    return tables.DAILY_FACT.of(spark, rows)


@pytest.fixture(scope="module")
def evses(spark):
    schema = "evse_id string, charging_station_id string, canton_abbreviation string"
    return make_df(
        spark, schema, [("a", "S1", "BE"), ("b", "S2", "JU"), ("c", "S3", "ZH")]
    )


@pytest.fixture(scope="module")
def locations(spark):
    return tables.LOCATIONS.of(spark, [("S1", 7.4, 46.9)])


@pytest.fixture(scope="module")
def plants(spark):
    rows = [
        ("BE", 6, 10.5, 200.0),
        ("BE", 7, 5.0, None),
        ("JU", 3, 1.5, 100.0),
        ("ZH", 5, 9.0, None),
    ]
    return tables.PLANTS.of(
        spark, [(i, 1, "Village", *row) for i, row in enumerate(rows)]
    )


def test_canton_report_rounds_ties_and_sorts_null_energy_first(fact, evses):
    assert usage.compute_canton_totals(fact, evses).collect() == [
        (9, None, 1, 9.0, None, "ZH"),
        (1, 100.0, 1, 1.0, 100.0, None),
        (7, 4.0, 0, None, None, "JU"),
        (5, 2.0, 2, 3.0, 1.0, "BE"),
    ]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (usage.station_daily_averages, ["S3", None, "S2", "S1"]),
        (usage.station_totals, ["S3", None, "S2", "S1"]),
        (usage.station_daily_totals, ["S1", "S2", "S3", None]),
    ],
)
def test_station_reports_are_sorted(fact, evses, locations, report, order):
    assert [
        row["charging_station_id"] for row in report(fact, evses, locations).collect()
    ] == order


def test_coordinates_are_labelled_correctly(fact, evses, locations):
    report_df = usage.station_totals(fact, evses, locations).dropna(subset=["latitude"])
    assert_rows_equal(report_df.select("latitude", "longitude"), [(46.9, 7.4)])


def test_capacity_is_rounded_per_canton_and_requires_renewable_plant(plants):
    assert_rows_equal(
        energy.compute_region_capacity(plants),
        [(12.0, 18.0, 12 / 18, "Espace Mitteland")],
    )


def test_region_percentage_is_sum_of_canton_percentages(fact, evses, plants):
    shares_df = energy.compute_canton_charging_shares(
        usage.compute_canton_totals(fact, evses), plants
    )
    assert [row["percentage_renewable_energy"] for row in shares_df.collect()] == [
        None,
        None,
        4.0,
        1.0,
    ]
    assert energy.compute_region_charging_shares(shares_df).collect()[-1] == (
        6.0,
        300.0,
        5.0,
        "Espace Mitteland",
    )


def test_fleet_demand_can_be_compared_with_annual_production(spark):
    shares_df = make_df(
        spark, "renewable_power_kwh double, canton_abbreviation string", [(1e5, "BE")]
    )
    cars_df = make_df(
        spark, "count_2021 int, canton_abbreviation string", [(30, "BE"), (None, "BE")]
    )
    annual_df = energy.compute_fleet_demand_shares(
        shares_df, cars_df, production_months=12
    )
    assert_rows_equal(annual_df, [(30, 5.0, 6.25, 1e5, "BE")])


def test_roads_are_sorted_by_traffic(spark, tiny_data):
    traffic = [row[1] for row in geography.road_coverage(spark, tiny_data).collect()]
    assert len(traffic) > 1 and traffic == sorted(traffic, reverse=True)


def test_reports_points_with_missing_coordinates(spark, evses, locations):
    schema = "nr_measuring_point bigint, coordinate_east int, coordinate_nord int"
    counters_df = make_df(spark, schema, [(1, 2600000, 1200000), (2, 2600000, None)])
    unlocated_df = roads.find_unlocated_points(counters_df, evses, locations)
    assert_rows_equal(unlocated_df, [("counter", "2"), ("evse", "b"), ("evse", "c")])


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    log_df = spark.range(60_000).select(
        col("id").cast("string").alias("evse_id"),
        lit("OP").alias("operator_id"),
        lit("Occupied").alias("evse_status"),
        lit(make_timestamp_str(0)).alias("stamp"),
    )
    baseline, with_duplicates = (
        activity.active_evses(df).first()
        for df in (log_df, log_df.union(log_df.repartition(3)))
    )
    assert (
        baseline["active_evses"]
        == with_duplicates["active_evses"]
        == pytest.approx(60_000, rel=0.05)
    )


def test_approx_quantile_rank_error_is_within_half_percent(spark, small_data):
    kwh_by_canton = defaultdict(list)
    with connect_duckdb(small_data) as connection:
        facts = connection.sql(sql.statement("placed_facts")).filter(
            "day_kwh IS NOT NULL"
        )
        for canton, kwh in (
            facts.select("canton_abbreviation, day_kwh").order("day_kwh").fetchall()
        ):
            kwh_by_canton[canton].append(kwh)
    quantile_rows = charging.approx_daily_kwh_quantiles(spark, small_data).collect()
    assert {row[0]: row["n_values"] for row in quantile_rows} == {
        key: len(values) for key, values in kwh_by_canton.items()
    }
    for canton, count, *estimates in quantile_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                kwh_by_canton[canton][min_rank - 1]
                <= estimate
                <= kwh_by_canton[canton][max_rank - 1]
            )
