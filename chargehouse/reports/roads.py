"""Charger coverage along national roads, measured around their traffic counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    min_by,
    try_divide,
    when,
)

from chargehouse.columns import COORDINATES, COUNTER_ID, STATION_ID
from chargehouse.functions.geo import lv95_to_wgs84, make_point
from chargehouse.functions.numbers import sum_or_zero
from chargehouse.operators.frames import prepend_literal_columns, sum_columns
from chargehouse.operators.grid import join_within_radius
from chargehouse.operators.ordering import with_group_row_number
from chargehouse.operators.skew import join_skewed
from chargehouse.storage.table import Table

# The outer radii of the distance rings around a counter.
RING_RADII_KM = (1, 2, 5, 10)


def get_ring_column_names(radii_km: Sequence[int] = RING_RADII_KM) -> list[str]:
    """Return the ring column names. They say "stations" to match dashboards, but count EVSEs."""
    range_labels = [
        radii_km[0],
        *(f"{inner}_to_{outer}" for inner, outer in zip(radii_km, radii_km[1:])),
    ]
    return [f"charging_stations_{label}km" for label in range_labels]


_ROAD_SCHEMA = "national_road string, monthly_traffic_average bigint, " + ", ".join(
    f"{ring} bigint" for ring in get_ring_column_names()
)
ROADS = Table("national_roads_with_charging_station_nearby", _ROAD_SCHEMA)
ROADS_WITH_DETOUR = Table(
    "national_roads_with_charging_station_in_2_to_5km_radius", _ROAD_SCHEMA
)
UNLOCATED_POINTS = Table("points_without_coordinates", "kind string, id string")


def with_wgs84_coordinates(counters: DataFrame) -> DataFrame:
    """Add `longitude` and `latitude` to rows with LV95 coordinates."""
    return counters.withColumns(lv95_to_wgs84(*map(col, COORDINATES)))


def build_counter_points(counters: DataFrame) -> DataFrame:
    """Add a WGS84 `point` column, dropping rows that lack either LV95 coordinate."""
    point = make_point(col("longitude"), col("latitude")).alias("point")
    return with_wgs84_coordinates(counters.dropna(subset=COORDINATES)).select(
        *counters.columns, point
    )


def build_station_points(locations: DataFrame) -> DataFrame:
    """Replace the location dimension's two coordinate columns with a `point` column."""
    return locations.withColumn("point", make_point(*map(col, COORDINATES))).drop(
        *COORDINATES
    )


def build_traffic_points(traffic: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each measured counter's first traffic value, with its road and position if known."""
    first_measurements = (
        traffic.dropna(subset=[COUNTER_ID])
        .groupBy(COUNTER_ID)
        .agg(min_by("annual_average", "nr").alias("annual_average"))
    )
    attributes = counters.select(
        COUNTER_ID, "point_name", "road", "canton_abbreviation", *COORDINATES
    )
    return first_measurements.join(attributes, COUNTER_ID, "left")


def find_counter_evse_pairs(
    counters: DataFrame,
    evses: DataFrame,
    locations: DataFrame,
    radius_km: float = RING_RADII_KM[-1],
) -> DataFrame:
    """Return all counter-EVSE pairs within `radius_km`. Distances are computed per station."""
    counter_points = build_counter_points(counters).select(COUNTER_ID, "point")
    nearby_stations = join_within_radius(
        counter_points, build_station_points(locations), radius_km
    )
    return join_skewed(evses, nearby_stations, STATION_ID).select(
        COUNTER_ID, "evse_id", "distance_km"
    )


def count_evses_per_ring(
    traffic_points: DataFrame,
    evses: DataFrame,
    locations: DataFrame,
    radii_km: Sequence[int] = RING_RADII_KM,
) -> DataFrame:
    """Add the EVSE count of each distance ring to the output of `build_traffic_points`.

    A ring's outer radius is inclusive. Both sides are reduced to distinct positions before the
    spatial join.
    """
    station_sizes = evses.groupBy(STATION_ID).agg(count("*").alias("n_evses"))
    evses_per_position = (
        station_sizes.join(locations, STATION_ID)
        .groupBy(*COORDINATES)
        .agg(*sum_columns("n_evses"))
    )
    counter_points = build_counter_points(
        traffic_points.select(*COORDINATES).distinct()
    )
    nearby_pairs = join_within_radius(
        counter_points, build_station_points(evses_per_position), radii_km[-1]
    )

    distance = col("distance_km")
    ring_cols = get_ring_column_names(radii_km)
    ring_aggs = [
        F.sum(when((distance > inner) & (distance <= outer), col("n_evses"))).alias(
            name
        )
        for name, inner, outer in zip(ring_cols, [-1, *radii_km], radii_km)
    ]
    ring_counts = traffic_points.join(
        nearby_pairs.groupBy(*COORDINATES).agg(*ring_aggs), COORDINATES, "left"
    )
    return ring_counts.select(*traffic_points.columns, *ring_cols).fillna(0, ring_cols)


def unpivot_nonempty_rings(ring_counts: DataFrame) -> DataFrame:
    """Unpivot the EVSE counts to one row per counter and non-empty `ring`."""
    id_cols = [
        COUNTER_ID,
        "point_name",
        "road",
        "canton_abbreviation",
        "annual_average",
    ]
    return ring_counts.unpivot(
        id_cols, _find_ring_columns(ring_counts), "ring", "n_evses"
    ).filter(col("n_evses") > 0)


def compute_road_coverage(ring_counts: DataFrame) -> DataFrame:
    """Sum traffic and ring counts per road, excluding counters with zero traffic.

    An EVSE near several counters is counted once for each. `monthly_traffic_average` is named for
    dashboard compatibility; it is actually the sum of the counters' annual averages.
    """
    return (
        ring_counts.filter(
            col("road").isNotNull() & ~col("annual_average").eqNullSafe(0)
        )
        .groupBy(col("road").alias("national_road"))
        .agg(
            sum_or_zero("annual_average").alias("monthly_traffic_average"),
            *sum_columns(*_find_ring_columns(ring_counts)),
        )
    )


def filter_roads_with_detour_chargers(coverage: DataFrame) -> DataFrame:
    """Return the roads that have EVSEs 2 to 5 km from a counter."""
    return coverage.filter(col("charging_stations_2_to_5km") != 0)


def sort_by_traffic_desc(coverage: DataFrame) -> DataFrame:
    return coverage.orderBy(desc("monthly_traffic_average"))


def find_unlocated_points(
    traffic_points: DataFrame, evses: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the counters and EVSEs left out of the ring counts because they have no position."""
    has_coordinates = col(COORDINATES[0]).isNotNull() & col(COORDINATES[1]).isNotNull()
    unlocated_counters = traffic_points.filter(~has_coordinates).select(
        col(COUNTER_ID).cast("string").alias("id")
    )
    unlocated_evses = (
        join_skewed(evses, locations, STATION_ID, "left_anti")
        .select("evse_id")
        .toDF("id")
    )
    return prepend_literal_columns(unlocated_counters, kind="counter").unionByName(
        prepend_literal_columns(unlocated_evses, kind="evse")
    )


def rank_underserved_counters(ring_counts: DataFrame) -> DataFrame:
    """Rank each road's counters by traffic per EVSE within 5 km. Those with no EVSE rank first."""
    traffic = col("annual_average")
    counter_demand = (
        ring_counts.dropna(subset=["road", *COORDINATES])
        .filter(traffic > 0)
        .withColumn("evses_within_5km", sum(map(col, get_ring_column_names((1, 2, 5)))))
        .withColumn("vehicles_per_evse", try_divide(traffic, "evses_within_5km"))
        .select(COUNTER_ID, "road", traffic, "evses_within_5km", "vehicles_per_evse")
    )
    order_by = [desc_nulls_first("vehicles_per_evse"), traffic.desc(), COUNTER_ID]
    return with_group_row_number(counter_demand, "need_rank", ["road"], order_by)


def _find_ring_columns(ring_counts: DataFrame) -> list[str]:
    return [
        name for name in ring_counts.columns if name.startswith("charging_stations_")
    ]
