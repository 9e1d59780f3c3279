"""Exact single-linkage clustering of points at any density."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from chargehouse.functions.geo import EARTH_RADIUS_KM, haversine_km
from chargehouse.functions.numbers import sum_or_zero
from chargehouse.operators.components import connected_components
from chargehouse.operators.frames import union_all
from chargehouse.operators.grid import (
    TOLERANCE_KM,
    Grid,
    SearchThresholds,
    max_distance_km,
    min_distance_km,
)
from chargehouse.operators.skew import join_skewed
from chargehouse.storage.scratch import materialize

_MAX_LEVEL = 5


def cluster_by_distance(
    points: DataFrame, link_km: float, thresholds: SearchThresholds = SearchThresholds()
) -> DataFrame:
    """Cluster points (`id`, `point`) transitively connected by distances of at most `link_km`.

    Returns `id`, `cluster_id` (the cluster's smallest id) and `cluster_size`.

    Linked point pairs are never fully enumerated, as their number is quadratic in dense areas. Cells
    are small enough that all points within one are linked, so only links between neighbouring cells
    need to be checked.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    guaranteed_link_km = chord_km - TOLERANCE_KM
    grid = Grid(guaranteed_link_km / math.sqrt(3), _MAX_LEVEL, thresholds)
    indexed_points = materialize(
        points.select("id", "point", grid.cell_of(col("point"), lit(0)).alias("node"))
    )
    edges = _find_linked_cells(
        grid, indexed_points.select("point").distinct(), link_km, guaranteed_link_km
    )
    labelled = join_skewed(indexed_points, connected_components(edges), "node", "left")
    members = materialize(
        labelled.select("id", coalesce("component", "node").alias("component"))
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_skewed(members, clusters, "component").drop("component")


def _find_linked_cells(
    grid: Grid, points: DataFrame, link_km: float, guaranteed_link_km: float
) -> DataFrame:
    """Find pairs (`a`, `b`) of top-level cells that contain points at most `link_km` apart.

    Bounding boxes resolve most pairs. Of the remainder, leaf pairs are compared point by point and
    dense cells are expanded into their sub-cells for the next iteration.
    """
    cell_points = grid.with_own_cells(points)
    boxes = materialize(grid.boxes(cell_points))
    candidates = _find_neighbouring_cells(
        grid, boxes.filter(col("cell.level") == 0), link_km
    )
    is_possible_link = min_distance_km("box_a", "box_b") <= link_km + TOLERANCE_KM
    is_guaranteed_link = max_distance_km("box_a", "box_b") <= guaranteed_link_km
    is_leaf_pair = col("box_a.is_leaf") & col("box_b.is_leaf")
    comparison_count = sum_or_zero(col("box_a.size").cast("double") * col("box_b.size"))

    edges = []
    while True:
        nearby_pairs = materialize(candidates.filter(is_possible_link))
        confirmed = nearby_pairs.filter(is_guaranteed_link).select("a", "b")
        unresolved = nearby_pairs.join(confirmed, ["a", "b"], "left_anti")
        dense_pairs = unresolved.filter(~is_leaf_pair)
        if (
            dense_pairs.agg(comparison_count).first()[0]
            <= grid.thresholds.direct_comparisons
        ):
            return union_all(
                [*edges, confirmed, _compare_points(unresolved, cell_points, link_km)]
            )
        edges += [
            confirmed,
            _compare_points(unresolved.filter(is_leaf_pair), cell_points, link_km),
        ]
        candidates = _expand_to_subcells(
            _expand_to_subcells(dense_pairs, "box_a", boxes), "box_b", boxes
        )


def _find_neighbouring_cells(
    grid: Grid, top_level_boxes: DataFrame, link_km: float
) -> DataFrame:
    sources = top_level_boxes.select(col("cell").alias("a"), col("box").alias("box_a"))
    corners = col("box_a.low"), col("box_a.high")
    return (
        grid.with_cells_near(sources, *corners, lit(link_km), level=lit(0))
        .filter(col("a") < col("cell"))
        .join(top_level_boxes, "cell")
        .select("a", col("cell").alias("b"), "box_a", col("box").alias("box_b"))
    )


def _expand_to_subcells(
    pairs: DataFrame, box_column: str, boxes: DataFrame
) -> DataFrame:
    """Replace the bounding box in `box_column` with those of its sub-cells, one row each."""
    children = pairs.withColumn("parent", col(box_column)["cell"]).join(boxes, "parent")
    return children.withColumn(box_column, col("box")).select(*pairs.columns)


def _compare_points(
    pairs: DataFrame, cell_points: DataFrame, link_km: float
) -> DataFrame:
    for side in ("a", "b"):
        points = cell_points.select("cell", col("point").alias(f"point_{side}"))
        pairs = pairs.withColumn("cell", col(f"box_{side}.cell")).join(points, "cell")
    linked = pairs.filter(haversine_km(col("point_a"), col("point_b")) <= link_km)
    return linked.select("a", "b")
