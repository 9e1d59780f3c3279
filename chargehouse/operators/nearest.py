"""Exact nearest-neighbour join with no maximum search distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, row_number, struct, when

from chargehouse.functions.geo import EARTH_RADIUS_KM, haversine_km
from chargehouse.functions.numbers import sum_or_zero
from chargehouse.operators.frames import union_all
from chargehouse.operators.grid import (
    TOLERANCE_KM,
    Grid,
    SearchThresholds,
    point_to_bbox,
    max_distance_km,
    min_distance_km,
)
from chargehouse.operators.skew import join_skewed
from chargehouse.storage.scratch import materialize

# Grid cells range from a single cube enclosing the globe down to 6 cm cubes.
_TOP_EDGE_KM = 2.0**14
_MAX_LEVEL = 14
# Grid levels probed for an initial upper bound. Only unbounded points move on to the next group.
_BOUNDING_LEVELS = ((14, 12, 10, 8), (7, 6), (5, 4), (3, 2, 1, 0))
# Distances that are equal when rounded to this many decimal places count as a tie.
_TIE_DECIMALS = 9


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    skip_own_id: bool = False,
    thresholds: SearchThresholds = SearchThresholds(),
) -> DataFrame:
    """Return the nearest target for each query row as `id`, `nearest_id` and `distance_km`.

    Both inputs must have a unique `id` and a `point`. `skip_own_id` excludes self-matches. Ties are
    broken by the smallest id, and queries without a match are omitted.

    The search runs once per distinct query point. The finest non-empty cells around a point give an
    upper bound on the distance, so only isolated points join on coarse cells. Cells beyond the
    bound are pruned, and dense cells are expanded level by level as the bound tightens. Each query
    is therefore compared with only a few leaf cells, in both dense and sparse areas.
    """
    grid = Grid(_TOP_EDGE_KM, _MAX_LEVEL, thresholds)
    queries = materialize(queries.select("id", "point"))
    target_cells = grid.with_own_cells(
        materialize(_keep_two_targets_per_point(targets))
    )
    boxes = materialize(grid.boxes(target_cells))

    candidates = _find_initial_candidates(
        grid, queries.select("point").distinct(), boxes
    )
    leaf_dfs = []
    while True:
        remaining = materialize(_prune_candidates(candidates))
        non_leaves = remaining.filter(~col("box.is_leaf"))
        if (
            non_leaves.agg(sum_or_zero("box.size")).first()[0]
            <= thresholds.direct_comparisons
        ):
            neighbours = _find_two_nearest(
                union_all([*leaf_dfs, remaining]), target_cells
            )
            return _select_nearest(queries, neighbours, skip_own_id)
        leaf_dfs.append(remaining.filter("box.is_leaf"))
        parents = non_leaves.select("point", col("box.cell").alias("parent"))
        candidates = parents.join(boxes, "parent")


def _keep_two_targets_per_point(targets: DataFrame) -> DataFrame:
    """Keep the two smallest ids per point. The second is needed when the first is a self-match."""
    rank = row_number().over(Window.partitionBy("point").orderBy("id"))
    return (
        targets.select("id", "point", rank.alias("rank"))
        .filter("rank <= 2")
        .drop("rank")
    )


def _find_initial_candidates(
    grid: Grid, points: DataFrame, boxes: DataFrame
) -> DataFrame:
    is_bounded = (col("reach") < 2 * EARTH_RADIUS_KM).eqNullSafe(True)
    bounded_dfs = []
    for levels in _BOUNDING_LEVELS:
        nearby_boxes = _with_distance_bounds(
            grid.with_own_cells(points, levels).join(boxes, "cell", "left")
        )
        upper_bounds = materialize(
            nearby_boxes.groupBy("point").agg(F.min("at_most").alias("reach"))
        )
        bounded_dfs.append(upper_bounds.filter(is_bounded))
        points = upper_bounds.filter(~is_bounded)
        if points.isEmpty():
            break
    all_bounds = union_all([*bounded_dfs, points])
    point, radius = col("point"), col("reach")
    with_level = all_bounds.withColumn("level", grid.level_for(radius))
    return grid.with_cells_near(with_level, point, point, radius, col("level")).join(
        boxes, "cell"
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    min_upper_bound = F.min("at_most").over(Window.partitionBy("point"))
    with_bounds = _with_distance_bounds(candidates).withColumn("best", min_upper_bound)
    return with_bounds.filter(col("at_least") <= col("best") + TOLERANCE_KM).select(
        "point", "box"
    )


def _with_distance_bounds(candidates: DataFrame) -> DataFrame:
    """Add lower (`at_least`) and upper (`at_most`) bounds on the distance to a box's targets.

    A box that might contain only the query row itself provides no useful upper bound.
    """
    has_other_target = (col("box.size") > 1) | (col("at_least") > TOLERANCE_KM)
    upper_bound = when(has_other_target, max_distance_km("own_box", "box")).otherwise(
        2 * EARTH_RADIUS_KM
    )
    return (
        candidates.withColumn("own_box", point_to_bbox(col("point")))
        .withColumn("at_least", min_distance_km("own_box", "box"))
        .withColumn("at_most", upper_bound)
    )


def _find_two_nearest(candidates: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Return the two nearest targets per point as `answer`, since one may be a self-match."""
    targets = target_cells.withColumnsRenamed({"id": "nearest_id", "point": "target"})
    neighbour = struct(
        rint(col("distance_km") * 10**_TIE_DECIMALS), "nearest_id", "distance_km"
    )
    return (
        candidates.select("point", "box.cell")
        .join(targets, "cell")
        .withColumn("distance_km", haversine_km(col("point"), col("target")))
        .select("point", neighbour.alias("answer"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("point").orderBy("answer"))
        )
        .filter("rank <= 2")
    )


def _select_nearest(
    queries: DataFrame, neighbours: DataFrame, skip_own_id: bool
) -> DataFrame:
    pairs = join_skewed(queries, neighbours, "point")
    if skip_own_id:
        pairs = pairs.filter(col("id") != col("answer.nearest_id"))
    nearest = pairs.groupBy("id").agg(F.min("answer").alias("best"))
    return nearest.select("id", "best.nearest_id", "best.distance_km")
