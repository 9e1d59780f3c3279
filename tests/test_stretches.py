import pytest

from chargehouse.lake.tables import EVSE_REGISTER, ROAD_POSTS
from chargehouse.operators.screening import filter_accepted, count_reject_reasons
from chargehouse.plans import geography
from chargehouse.reports import roads, stretches
from chargehouse.warehouse import tables
from tests.builders import make_df
from tests.comparing import assert_rows_equal

ROAD_LOCATION_SCHEMA = "road string, coordinate_east int, coordinate_nord int"
# A 100 km main road with a 40 km branch starting at its midpoint.
T_JUNCTION_POSTS = [
    ("A1", 1, 10_000 * n, 2550000 + 10_000 * n, 1200000) for n in range(11)
] + [("a1", 2, 7000 + 10_000 * n, 2600000, 1200000 - 10_000 * n) for n in range(5)]


def screen_test_posts(spark, posts):
    indexed_posts = [(i, *post) for i, post in enumerate(posts)]
    return stretches.validate_posts(make_df(spark, ROAD_POSTS, indexed_posts))


def build_stretches_df(spark, posts, stations):
    """Collect the road stretches without a charger. Only station `S` has an EVSE."""
    sites_df = roads.with_wgs84_coordinates(
        make_df(spark, ROAD_LOCATION_SCHEMA, stations)
    )
    locations_df = sites_df.select("road", "longitude", "latitude").toDF(
        *tables.LOCATIONS.columns
    )
    register_df = make_df(
        spark, EVSE_REGISTER, [{"evse_id": "E", "charging_station_id": "S"}]
    )
    valid_posts_df = filter_accepted(screen_test_posts(spark, posts))
    return stretches.find_stretches_without_charger(
        valid_posts_df, register_df, locations_df
    ).collect()


def test_charger_splits_bent_road_into_two_stretches(spark):
    # Two 50 km legs that meet at a sharp bend, with a charger halfway along the first.
    first_leg = [(2600000 + 1400 * n, 1150000 + 4800 * n) for n in range(11)]
    second_leg = [(2614000 + 1400 * n, 1198000 - 4800 * n) for n in range(1, 11)]
    posts = [
        ("A1", 1, 5000 * n, *coords) for n, coords in enumerate(first_leg + second_leg)
    ]
    actual = build_stretches_df(
        spark, posts, [("S", *first_leg[5]), ("unequipped", *second_leg[5])]
    )
    assert_rows_equal(
        [row[:5] for row in actual],
        [("A1", 1, 70.0, 30.0, 100.0), ("A1", 2, 20.0, 0.0, 20.0)],
    )
    assert sorted(row["farthest_km"] for row in actual) == pytest.approx(
        [25, 31.9], abs=0.2
    )


def test_t_junction_preserves_branches_and_lengths(spark):
    actual = build_stretches_df(spark, T_JUNCTION_POSTS, [])
    expected = [("A1", 1, 100.0, 0.0, 100.0, 1), ("A1", 2, 40.0, 7.0, 47.0, 2)]
    assert_rows_equal([(*row[:5], row["branch_id"]) for row in actual], expected)


def test_invalid_posts_are_corrected_or_rejected(spark):
    posts = [
        *[("A1", 1, 0, 2600000, 1200000)] * 2,
        (None, 1, 100, 1200100, 2600000),
        *[("A1", 1, 200, 2600000, north) for north in (1200200, 1200900)],
        *[("A1", 1, 300, 0, 0), ("A1", 1, 400, None, 1200400)],
        *[("A1", 1, None, 2600000, 1200000), ("A1", None, 0, 2600000, 1200000)],
    ]
    validated_df = screen_test_posts(spark, posts)
    assert_rows_equal(
        filter_accepted(validated_df),
        [("A1", 1, 0, 2600000, 1200000), ("A1", 1, 100, 2600000, 1200100)],
    )
    assert dict(count_reject_reasons(validated_df).collect()) == {
        "conflicting rows share the key": 2,
        "no position in the country": 2,
        "no metre mark": 1,
        "no branch or road": 1,
    }


def test_counters_are_snapped_to_road_or_have_unmatched_reason(spark):
    locations = [
        ("a 1", 2600030, 1189875),
        ("A1", 2610000, 1190000),
        ("A1", None, 1),
        ("A9", 1, 1),
    ]
    rows = [(i, *location) for i, location in enumerate([*locations, (None, 1, 1)])]
    counters_df = make_df(
        spark, f"nr_measuring_point bigint, {ROAD_LOCATION_SCHEMA}", rows
    )
    null_position = (None, None, None)
    assert_rows_equal(
        stretches.snap_counters_to_roads(
            filter_accepted(screen_test_posts(spark, T_JUNCTION_POSTS)), counters_df
        ),
        [
            (0, "A1", 2, 17.125, 0.03, None),
            (1, "A1", *null_position, "too far from its road"),
            (2, "A1", *null_position, "no position"),
            (3, "A9", *null_position, "its road has no posts"),
            (4, None, *null_position, "no road"),
        ],
    )


def test_over_90_percent_of_sample_counters_snap_to_roads(spark, small_data):
    rows = geography.counters_along_roads(spark, small_data).collect()
    assert all((row["km"] is None) != (row["reason"] is None) for row in rows)
    assert sum(row["reason"] is None for row in rows) > 0.9 * len(rows)
