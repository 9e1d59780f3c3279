"""Station siting reports: nearest fast chargers, site clusters and expansion candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chargehouse.columns import COORDINATES, STATION_ID
from chargehouse.operators.clusters import cluster_by_distance
from chargehouse.operators.coverage import greedy_cover
from chargehouse.operators.grid import join_within_radius
from chargehouse.operators.nearest import find_nearest_neighbours
from chargehouse.reports.roads import build_counter_points, build_station_points

FAST_CHARGER_MIN_KW = 50
SITE_LINK_KM = 0.05
DETOUR_KM = 5.0


def find_nearest_fast_charger(
    evses: DataFrame, locations: DataFrame, min_power_kw: int = FAST_CHARGER_MIN_KW
) -> DataFrame:
    """For each station, find the nearest other station with an EVSE of at least `min_power_kw`."""
    stations = build_station_points(locations).withColumnRenamed(STATION_ID, "id")
    fast_station_ids = (
        evses.filter(col("power") >= min_power_kw)
        .select(col(STATION_ID).alias("id"))
        .distinct()
    )
    neighbours = find_nearest_neighbours(
        stations, stations.join(fast_station_ids, "id"), skip_own_id=True
    )
    report = stations.select("id").join(neighbours, "id", "left")
    return report.withColumnsRenamed(
        {"id": STATION_ID, "nearest_id": "nearest_station_id"}
    )


def cluster_charging_sites(
    locations: DataFrame, link_distance_km: float = SITE_LINK_KM
) -> DataFrame:
    """Cluster neighbouring stations into sites, so that one car park counts as one location."""
    clusters = cluster_by_distance(
        build_station_points(locations).withColumnRenamed(STATION_ID, "id"),
        link_distance_km,
    )
    column_mapping = {
        "id": STATION_ID,
        "cluster_id": "site_id",
        "cluster_size": "site_size",
    }
    return clusters.withColumnsRenamed(column_mapping)


def select_stations_to_expand(
    traffic_points: DataFrame,
    locations: DataFrame,
    max_stations: int = 20,
    radius_km: float = DETOUR_KM,
) -> DataFrame:
    """Greedily select stations, each covering the most traffic not covered by earlier selections.

    `traffic_points` is the output of `roads.build_traffic_points`. Both sides are reduced to
    distinct positions: co-located counters are always covered together, and among co-located
    stations only the one with the smallest id can be selected.
    """
    demand = (
        traffic_points.filter(col("annual_average") > 0)
        .groupBy(*COORDINATES)
        .agg(
            F.min("nr_measuring_point").alias("item"),
            F.sum("annual_average").alias("weight"),
            count("*").alias("size"),
        )
    )
    candidates = locations.groupBy(*COORDINATES).agg(
        F.min(STATION_ID).alias("candidate")
    )
    coverage_pairs = join_within_radius(
        build_counter_points(demand), build_station_points(candidates), radius_km
    )
    selected = greedy_cover(
        coverage_pairs.select("candidate", "item", "weight", "size"), max_stations
    )
    return selected.withColumnsRenamed(
        {
            "candidate": STATION_ID,
            "new_size": "new_counters",
            "new_weight": "new_traffic",
            "total_weight": "served_traffic",
        }
    )
