import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, collect_list

from chargehouse.functions.geo import make_point
from chargehouse.operators.clusters import cluster_by_distance
from chargehouse.operators.components import connected_components
from chargehouse.operators.coverage import greedy_cover
from chargehouse.operators.grid import SearchThresholds, join_within_radius
from chargehouse.operators.nearest import find_nearest_neighbours
from chargehouse.plans import geography, sql
from tests.brute_force import distance_km, greedy_max_coverage, groups
from tests.builders import make_df
from tests.comparing import assert_rows_equal, connect_duckdb

# The default thresholds, and ones low enough that every dense grid cell is subdivided.
THRESHOLDS = [SearchThresholds(), SearchThresholds(leaf_size=6, direct_comparisons=0)]


def generate_coordinates(seed: int) -> dict[str, tuple[float, float]]:
    """Return (longitude, latitude) pairs keyed by point ID.

    Includes a dense car park, town- and country-scale clusters, points near the antimeridian
    and the North Pole, and a few isolated points.
    """
    rng = random.Random(seed)

    def generate_cluster(count, longitude, latitude, spread):
        return [
            (longitude + rng.uniform(0, spread), latitude + rng.uniform(0, spread))
            for _ in range(count)
        ]

    points = [
        *[(8.5, 47.3)] * 15,
        *generate_cluster(40, 8.5, 47.3, 0.00012),
        *generate_cluster(40, 8.50072, 47.3, 0.00012),
        *generate_cluster(40, 8.5, 47.30058, 0.00012),
        *generate_cluster(90, 8.51, 47.3, 0.005),
        *generate_cluster(40, 6.0, 46.0, 2.0),
        *generate_cluster(6, 179.9994, 10.0, 0.0006),
        *generate_cluster(6, -180.0, 10.0, 0.0006),
        *[(rng.uniform(-180, 180), 89.9997) for _ in range(6)],
        *[(0.0, 0.0), (0.0, 0.0), (47.3, 8.5), (-171.5, -47.3)],
    ]
    return {
        f"P{n}": point for n, point in zip(rng.sample(range(1000), len(points)), points)
    }


def make_points_df(spark, points, id_col="id"):
    rows = [(point_id, *point) for point_id, point in points.items()]
    df = make_df(spark, f"{id_col} string, lon double, lat double", rows)
    return df.select(id_col, make_point(col("lon"), col("lat")).alias("point"))


@pytest.mark.parametrize("radius_km", [0.05, 10, 3000])
def test_radius_join_matches_brute_force(spark, radius_km):
    centres = dict(list(generate_coordinates(1).items())[::5])
    targets = generate_coordinates(2)
    pairs_df = join_within_radius(
        make_points_df(spark, centres, "a"),
        make_points_df(spark, targets, "b"),
        radius_km,
    )
    all_pairs = [
        (a, b, distance_km(centres[a], targets[b])) for a in centres for b in targets
    ]
    expected = [pair for pair in all_pairs if pair[2] <= radius_km]
    assert_rows_equal(pairs_df.select("a", "b", "distance_km"), expected)


@pytest.mark.parametrize("thresholds", THRESHOLDS)
def test_nearest_neighbours_match_brute_force(spark, thresholds):
    query_points = generate_coordinates(3)
    targets = dict(list(query_points.items())[:-4:3])

    def find_nearest(query_id):
        distances = {
            t: distance_km(query_points[query_id], targets[t])
            for t in targets
            if t != query_id
        }
        nearest_id = min(
            distances, key=lambda target: (round(distances[target], 9), target)
        )
        return query_id, nearest_id, distances[nearest_id]

    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, query_points),
        make_points_df(spark, targets),
        skip_own_id=True,
        thresholds=thresholds,
    )
    assert_rows_equal(neighbours_df, map(find_nearest, query_points))


def test_single_target_skips_self_match_but_matches_other_points(spark):
    query_points = {"fast": (8.0, 47.0), "beside": (8.0, 47.0)}
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, query_points),
        make_points_df(spark, {"fast": (8.0, 47.0)}),
        skip_own_id=True,
    )
    assert_rows_equal(neighbours_df, [("beside", "fast", 0.0)])


@pytest.mark.parametrize("thresholds", THRESHOLDS)
def test_clusters_match_brute_force(spark, thresholds):
    points = generate_coordinates(4)
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if distance_km(points[a], points[b]) <= 0.05
    ]
    expected = [
        (point_id, min(cluster), len(cluster))
        for cluster in groups(points, edges)
        for point_id in cluster
    ]
    assert_rows_equal(
        cluster_by_distance(make_points_df(spark, points), 0.05, thresholds), expected
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    edges = [
        *pairwise(range(120)),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 301),
        (301, 300),
    ]
    components_df = connected_components(
        make_df(spark, "a int, b int", [*edges, (400, 400)])
    )
    component_rows = (
        components_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert {frozenset(row["nodes"]) for row in component_rows} == groups(nodes, edges)


@pytest.mark.parametrize(("seed", "picks"), [(0, 1), (1, 8), (2, 100)])
def test_greedy_cover_matches_sequential_greedy(spark, seed, picks):
    rng = random.Random(seed)
    weights = {item: rng.choice([1, 1, 2, 3]) for item in range(60)}
    starts = {f"C{n}": rng.randrange(55) for n in range(70)}
    coverage = {
        candidate: set(range(start, start + rng.randrange(1, 6)))
        for candidate, start in starts.items()
    }
    rows = [
        (candidate, item, weights[item], 1)
        for candidate, items in coverage.items()
        for item in items
    ]
    coverage_df = make_df(
        spark, "candidate string, item int, weight bigint, size bigint", rows
    )
    assert greedy_cover(coverage_df, picks).collect() == greedy_max_coverage(
        coverage, weights, picks
    )


def test_stations_to_expand_match_sequential_greedy(spark, small_data):
    with connect_duckdb(small_data) as connection:
        stations = connection.sql(sql.statement("dim_station_locations")).fetchall()
        counters = connection.sql(
            f"""SELECT DISTINCT nr_measuring_point, annual_average, longitude, latitude
            FROM ({sql.statement("counter_traffic_points")})
            JOIN ({sql.statement("reproject_counters")}) USING (coordinate_east, coordinate_nord)
            WHERE annual_average > 0"""
        ).fetchall()
    coverage = {
        station_id: {
            counter[0] for counter in counters if distance_km(counter[2:], point) <= 5
        }
        for station_id, *point in stations
    }
    expected = greedy_max_coverage(
        coverage, {counter[0]: counter[1] for counter in counters}, 20
    )
    assert geography.stations_to_expand(spark, small_data).collect() == expected
