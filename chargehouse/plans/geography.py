"""Geospatial plans for road coverage, distances and charging sites."""

from pyspark.sql import DataFrame, SparkSession

from chargehouse.concurrency import run_concurrently
from chargehouse.lake.reader import Lake
from chargehouse.lake.tables import COUNTER_SITES, ROAD_POSTS
from chargehouse.plans.workspace import Workspace, open_lake_mart
from chargehouse.reports import roads, siting, stretches
from chargehouse.warehouse.marts import LakeMart


def reproject_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the coordinates of each lake counter from the national grid to WGS84."""
    counters = Lake(spark, data_dir).read(COUNTER_SITES)
    return roads.with_wgs84_coordinates(
        counters.select("nr", "coordinate_east", "coordinate_nord")
    )


def counter_traffic_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured counter with its first traffic value, road and coordinates."""
    return _get_traffic_points(open_lake_mart(spark, data_dir))


def counter_evse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of traffic counter and charging point at most 10 km apart."""
    mart = open_lake_mart(spark, data_dir)
    return roads.find_counter_evse_pairs(mart.counters, mart.evses, mart.locations)


def counter_distance_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charging points in the 1, 2, 5 and 10 km rings around each measured counter."""
    rings = _compute_distance_rings(open_lake_mart(spark, data_dir))
    return rings.select(
        "nr_measuring_point", "road", "annual_average", *roads.get_ring_column_names()
    )


def counters_with_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per counter and distance ring that contains charging points."""
    return roads.unpivot_nonempty_rings(
        _compute_distance_rings(open_lake_mart(spark, data_dir))
    )


def road_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write traffic and nearby charging points per road, and the points missing coordinates."""
    mart = open_lake_mart(spark, data_dir)
    warehouse = Workspace(spark, output_dir).warehouse
    results = {
        roads.ROADS: roads.compute_road_coverage(_compute_distance_rings(mart)),
        roads.UNLOCATED_POINTS: roads.find_unlocated_points(
            _get_traffic_points(mart), mart.evses, mart.locations
        ),
    }
    run_concurrently(
        spark, lambda table: warehouse.write(table, results[table]), list(results)
    )
    return roads.sort_by_traffic_desc(warehouse.read(roads.ROADS))


def detour_roads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the roads that have charging points 2 to 5 km from a counter."""
    detour_roads_df = roads.filter_roads_with_detour_chargers(
        roads.compute_road_coverage(
            _compute_distance_rings(open_lake_mart(spark, data_dir))
        )
    )
    return roads.sort_by_traffic_desc(
        Workspace(spark, output_dir).stored(roads.ROADS_WITH_DETOUR, detour_roads_df)
    )


def underserved_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each road's counters by traffic per nearby charging point."""
    return roads.rank_underserved_counters(
        _compute_distance_rings(open_lake_mart(spark, data_dir))
    )


def road_stretches_without_charger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the stretches of each road with no charging point within 5 km, longest first."""
    mart = open_lake_mart(spark, data_dir)
    posts = _validate_and_store_posts(mart, output_dir)
    return stretches.find_stretches_without_charger(
        posts, mart.evse_register, mart.locations
    )


def counters_along_roads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snap each traffic counter to a branch and kilometre of its road, or report why it failed."""
    mart = open_lake_mart(spark, data_dir)
    return stretches.snap_counters_to_roads(
        _validate_and_store_posts(mart, output_dir), mart.counters
    )


def nearest_fast_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other fast-charging station for each station, with no distance limit."""
    mart = open_lake_mart(spark, data_dir)
    return siting.find_nearest_fast_charger(mart.evses, mart.locations)


def station_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into physical sites by transitively linking those at most 50 m apart."""
    return siting.cluster_charging_sites(open_lake_mart(spark, data_dir).locations)


def stations_to_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 stations whose expansion would cover the most unserved road traffic."""
    mart = open_lake_mart(spark, data_dir)
    return siting.select_stations_to_expand(_get_traffic_points(mart), mart.locations)


def _validate_and_store_posts(mart: LakeMart, output_dir: str | None) -> DataFrame:
    """Write and return the valid distance posts, quarantining the invalid ones."""
    validated_posts = stretches.validate_posts(mart.lake.read(ROAD_POSTS))
    return Workspace(mart.lake.spark, output_dir).stored(
        stretches.DISTANCE_POSTS, validated_posts
    )


def _get_traffic_points(mart: LakeMart) -> DataFrame:
    return roads.build_traffic_points(mart.traffic, mart.counters)


def _compute_distance_rings(mart: LakeMart) -> DataFrame:
    return roads.count_evses_per_ring(
        _get_traffic_points(mart), mart.evses, mart.locations
    )
