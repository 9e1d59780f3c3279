import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from chargehouse.lake.tables import EVSE_USAGE, POSTAL_AREAS, STATUS_LOG
from chargehouse.models import demand, forecast, segments
from chargehouse.plans import learning, sql
from chargehouse.plans.workspace import Workspace
from tests.builders import make_date, make_df, make_timestamp_str, make_status_rows
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.plans import plan_of, spy_on_method

EVSE_SCHEMA = "evse_id string, charging_station_id string"
PROFILE_SCHEMA = "charging_station_id string, " + ", ".join(
    f"{r} double" for r in segments.RATE_COLUMNS
)
STATION_SAMPLES_SQL = f"""
    SELECT * FROM ({sql.statement("samples")}) JOIN ({sql.statement("dim_evses")}) USING (evse_id)
    WHERE charging_station_id IS NOT NULL"""


def test_profiles_match_sql_and_clustering_converges(spark, small_data):
    rows = learning.station_usage_segments(spark, small_data).collect()
    rate_exprs = (
        f"coalesce(avg(occupied::INT) FILTER (hour(sampled_at) // 6 = {n}), 0)"
        for n in range(4)
    )
    with connect_duckdb(small_data) as connection:
        columns = ", ".join(["charging_station_id", *rate_exprs])
        expected_profiles = connection.sql(
            f"SELECT {columns} FROM ({STATION_SAMPLES_SQL}) GROUP BY 1"
        )
        assert_rows_equal([row[:5] for row in rows], expected_profiles.fetchall())

    rates = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([rates[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(rates[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row["centre_distance"] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_assigns_one_segment_per_profile_when_few_are_distinct(spark, distinct):
    rates = [10.0**-n for n in range(distinct) for _ in range(50 if n == 0 else 1)]
    profiles_df = make_df(
        spark,
        PROFILE_SCHEMA,
        [(f"S{n}", r, 0.0, 0.0, 0.0) for n, r in enumerate(rates)],
    )
    rows = segments.segment_stations(profiles_df).collect()
    assert len(rows) == len(rates)
    assert len({row["segment"] for row in rows}) == distinct
    assert all(row["centre_distance"] < 1e-12 for row in rows)


def test_forecast_beats_baseline_on_held_out_week(spark, small_data, tmp_path):
    forecast_df = learning.station_occupancy_forecast(spark, small_data, str(tmp_path))
    with connect_duckdb(small_data) as connection:
        expected = connection.sql(f"""WITH kept AS (
                SELECT *, date > max(date) OVER () - 7 AS is_test FROM ({STATION_SAMPLES_SQL})
            )
            SELECT charging_station_id, date_trunc('hour', sampled_at), avg(occupied::INT),
                   (SELECT avg(occupied::INT) FROM kept WHERE NOT is_test)
            FROM kept WHERE is_test GROUP BY 1, 2""").fetchall()
    assert_rows_equal(forecast_df.drop("predicted_rate"), expected)
    assert forecast_df.filter(col("predicted_rate").between(0, 1)).count() == len(
        expected
    )

    errors_df = Workspace(spark, str(tmp_path)).warehouse.read(forecast.FORECAST_ERRORS)
    mse_by_method = dict(errors_df.select("method", "mean_squared_error").collect())
    assert mse_by_method["forecast"] < 0.9 * mse_by_method["baseline"]


def test_forecast_learns_daily_pattern_without_test_week_leakage(spark):
    def predict(test_status):
        def get_status(station, hour):
            is_occupied = (hour % 24 < 12) == (station == "early")
            return (
                test_status
                if hour >= 14 * 24
                else "Occupied" if is_occupied else "Available"
            )

        rows = [
            (s, make_timestamp_str(h * 60), get_status(s, h))
            for h in range(21 * 24)
            for s in ("early", "late")
        ]
        log_df = make_df(
            spark,
            STATUS_LOG,
            make_status_rows(
                *rows, ("new", make_timestamp_str(20 * 1440), test_status)
            ),
        )
        evses_df = make_df(
            spark, EVSE_SCHEMA, [(name, name) for name in ("early", "late", "new")]
        )
        return {
            row[:2]: row[4]
            for row in forecast.forecast_last_week(log_df, evses_df).collect()
        }

    predictions = predict("Occupied")
    assert predictions == predict("Available")
    for (station, hour_start), rate in predictions.items():
        expected_rate = (
            0.5
            if station == "new"
            else float((hour_start.hour < 12) == (station == "early"))
        )
        assert rate == pytest.approx(expected_rate, abs=0.1)


def test_forecast_scales_partitions_with_input_and_is_unchanged_by_skew_handling(
    spark, monkeypatch
):
    rng = random.Random(0)
    rows = [
        (
            evse_id,
            make_timestamp_str(rng.randrange(10 * 1440)),
            rng.choice(["Occupied", "Available"]),
        )
        for evse_id in ["hot"] * 1500 + ["a", "b", "c", "unknown", None] * 100
    ]
    log_df = make_df(spark, STATUS_LOG, make_status_rows(*rows))
    evses_df = make_df(
        spark, EVSE_SCHEMA, [("hot", "S"), ("a", "S"), ("b", "T"), ("c", None)]
    )
    expected_df = forecast.forecast_last_week(log_df, evses_df)

    has_hot_key = forecast.has_hot_key
    assert_rows_equal(
        log_df.filter(has_hot_key(log_df, "evse_id", 500)).select("evse_id"),
        [("hot",)] * 1500,
    )
    monkeypatch.setattr(forecast, "has_hot_key", lambda *args: has_hot_key(*args, 500))
    monkeypatch.setattr("chargehouse.operators.skew.TASK_ROWS", 50)
    plans = spy_on_method(
        monkeypatch, DataFrameWriter, "parquet", lambda writer: plan_of(writer._df)
    )
    assert_rows_equal(forecast.forecast_last_week(log_df, evses_df), expected_df)
    num_partitions = re.search(
        r"hashpartitioning\(charging_station_id.*, (\d+)\)", plans[0]
    )[1]
    assert int(num_partitions) >= len(rows) / 50


def test_forecast_is_zero_without_training_samples(spark):
    log_df = make_df(
        spark, STATUS_LOG, make_status_rows(("a", make_timestamp_str(0), "Occupied"))
    )
    forecast_df = forecast.forecast_last_week(
        log_df, make_df(spark, EVSE_SCHEMA, [("a", "S")])
    )
    assert_rows_equal(forecast_df.drop("hour_start"), [("S", 1.0, 0.0, 0.0)])


def score_synthetic_sites(spark, occupancy_fn):
    """Train on 400 synthetic sites labelled by `occupancy_fn` and return scores in rank order."""
    rng = random.Random(5)

    def make_site(area_id):
        traffic = rng.randrange(50_000)
        fleet = rng.randrange(900)
        supply = 1 + area_id % 30
        occupancy = occupancy_fn(traffic, fleet, supply) * math.exp(rng.gauss(0, 0.05))
        return area_id, 6 + area_id / 100, 47.0, supply, traffic, 0, fleet, 0, occupancy

    schema = (
        "area_id bigint, longitude double, latitude double, evses_nearby bigint, "
        + ", ".join(f"{name} double" for name in [*demand.DEMAND_FEATURES, "occupancy"])
    )
    ideal_site = (9999, 7.0, 46.0, 0, 90_000, 0, 2000, 0, None)
    sites_df = make_df(spark, schema, [*map(make_site, range(400)), ideal_site])
    return sorted(
        demand.score_areas(sites_df, sites_df).collect(),
        key=lambda row: row["site_rank"],
    )


def test_demand_model_recovers_known_relationship_on_held_out_sites(spark):
    rows = score_synthetic_sites(
        spark, lambda t, f, s: 0.01 * (1 + t) ** 0.2 * (1 + f) ** 0.25 / s**0.5
    )
    assert rows[0]["skill"] > 0.85
    assert [row["site_rank"] for row in rows] == list(range(1, 402))
    assert (rows[0]["area_id"], rows[0]["present_occupancy"]) == (9999, None)
    assert all(row["new_evse_occupancy"] < row["present_occupancy"] for row in rows[1:])


def test_demand_model_does_not_treat_correlated_supply_as_causal(spark):
    rows = score_synthetic_sites(spark, lambda traffic, fleet, supply: 0.02 * supply)
    rows_with_evses = [row for row in rows if row["evses_nearby"]]
    assert all(
        row["new_evse_occupancy"] <= row["present_occupancy"] for row in rows_with_evses
    )
    assert rows[0]["skill"] < 0.1


def test_spatial_features_use_exact_coordinates(spark):
    # The sites are 0.995 and 1.005 km north of the first locality, which has a traffic counter.
    sites = [
        (7.4386, 46.9511 + km / 111.195, n_evses)
        for km, n_evses in [(0.995, 2), (1.005, 5)]
    ]
    areas = [(1, 3011, "a", 7.4386, 46.9511, 30), (2, 3012, "b", None, None, 10)]
    localities_df = demand.estimate_local_fleets(
        make_df(spark, POSTAL_AREAS, areas),
        make_df(
            spark,
            "postal_code int, canton_abbreviation string",
            [(3011, "BE"), (3012, "BE")],
        ),
        make_df(spark, "canton_abbreviation string, count_2021 int", [("BE", 80)]),
    )
    counter_schema = "annual_average int, coordinate_east int, coordinate_nord int"
    features_df = demand.build_spatial_features(
        make_df(spark, "longitude double, latitude double, n_evses bigint", sites),
        localities_df,
        make_df(
            spark, counter_schema, [(500, 2600000, 1200000), (70, 2604000, 1200000)]
        ),
    )
    assert features_df.count() == 3
    assert_rows_equal(
        features_df.filter("latitude = 46.9511"),
        [(7.4386, 46.9511, 2, 500, 570, 60.0, 60.0)],
    )


def test_evse_occupancy_drops_invalid_usage_records_and_averages_duplicates(spark):
    usage_records = [
        (1, 100, 10),
        (1, 100, 30),
        (31, 300, 180),
        (62, 0, 0),
        (62, 9, 10),
        (62, 9, -1),
    ]
    rows = [
        (n, "a", make_date(start_day), *minutes)
        for n, (start_day, *minutes) in enumerate(usage_records)
    ]
    assert_rows_equal(
        demand.compute_evse_occupancy(make_df(spark, EVSE_USAGE, rows)), [("a", 0.5)]
    )


def test_scores_all_geocoded_localities_and_new_evse_never_increases_occupancy(
    spark, small_data
):
    rows = learning.new_site_demand_model(spark, small_data).collect()
    with connect_duckdb(small_data) as connection:
        in_bounds_sql = "longitude BETWEEN 5.5 AND 11 AND latitude BETWEEN 45.5 AND 48"
        expected = connection.sql(
            f"SELECT area_id, coalesce({in_bounds_sql}, false) FROM postal_areas"
        )
        assert_rows_equal(
            [(row["area_id"], bool(row["site_rank"])) for row in rows],
            expected.fetchall(),
        )
    rows_with_evses = [row for row in rows if row["evses_nearby"]]
    assert rows_with_evses and all(
        row["new_evse_occupancy"] <= row["present_occupancy"] for row in rows_with_evses
    )
    assert rows[0]["skill"] is not None
