"""A 3D spatial grid index that turns distance queries into equi-joins.

Points are structs built by `functions.geo.make_point`. A *cell* is a struct (`level`, `x`, `y`, `z`)
of a cube's grid indices. A *box* is the bounding box of the points in a cell: the `cell`, the point
count (`size`), the `low` and `high` corners, and an `is_leaf` flag.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
)

from chargehouse.functions.geo import haversine_km

AXES = ("x", "y", "z")
# Added to every bound so that floating-point error cannot exclude a valid pair.
TOLERANCE_KM = 1e-6
# Each level divides the cell edge length of its parent level by this factor.
SPLIT_FACTOR = 4


class SearchThresholds(NamedTuple):
    """Limits at which a search stops subdividing cells. They affect performance, never results.

    Cells with at most `leaf_size` points are compared point by point. So are denser cells once they
    need at most `direct_comparisons` comparisons in total, which is cheaper than another iteration.
    """

    leaf_size: int = 32
    direct_comparisons: int = 500_000


def join_within_radius(
    centres: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Join each centre to all rows of `points` within `radius_km`, adding `distance_km`.

    Both inputs need a `point` column; the result keeps all their other columns. Each centre is
    replicated to the 27 surrounding cells, so pass the smaller table as `centres`.
    """
    grid = Grid(top_edge_km=radius_km)
    centre, level = col("centre"), lit(0)
    renamed = centres.withColumnRenamed("point", "centre")
    probes = grid.with_cells_near(renamed, centre, centre, lit(radius_km), level)
    return (
        points.withColumn("cell", grid.cell_of(col("point"), level))
        .join(probes, "cell")
        .withColumn("distance_km", haversine_km(centre, col("point")))
        .filter(col("distance_km") <= radius_km)
        .drop("cell", "centre", "point")
    )


@dataclass(frozen=True)
class Grid:
    """A hierarchical grid with cell edges of `top_edge_km` at level 0 and finer cells below it."""

    top_edge_km: float
    last_level: int = 0
    thresholds: SearchThresholds = SearchThresholds()

    def cell_of(self, point: Column, level: Column) -> Column:
        return _build_cell_key(
            level, lambda axis: floor(point[axis] / self._edge(level))
        )

    def level_for(self, length_km: Column) -> Column:
        """Return the finest level whose cells are at least `length_km` wide."""
        level = floor(
            log(float(SPLIT_FACTOR), self.top_edge_km / (length_km + TOLERANCE_KM))
        ).cast("int")
        return least(greatest(level, lit(0)), lit(self.last_level))

    def with_own_cells(self, df: DataFrame, levels: Iterable[int] = ()) -> DataFrame:
        """Explode each row by level (default: all) and add the `cell` containing its `point`."""
        level = explode(lit(list(levels or range(self.last_level + 1))))
        cell = self.cell_of(col("point"), col("_level"))
        return df.withColumn("_level", level).withColumn("cell", cell).drop("_level")

    def with_cells_near(
        self, df: DataFrame, low: Column, high: Column, radius_km: Column, level: Column
    ) -> DataFrame:
        """Explode each row by `cell` that may hold points within `radius_km` of the bounding box."""
        edge_km = self._edge(level)
        margin_km = radius_km + TOLERANCE_KM
        for axis in AXES:
            min_index = floor((low[axis] - margin_km) / edge_km)
            max_index = floor((high[axis] + margin_km) / edge_km)
            df = df.withColumn(f"_{axis}", explode(sequence(min_index, max_index)))
        cell = _build_cell_key(level, lambda axis: col(f"_{axis}"))
        return df.withColumn("cell", cell).drop(*(f"_{axis}" for axis in AXES))

    def boxes(self, cell_points: DataFrame) -> DataFrame:
        """Aggregate `with_own_cells` output into `cell`, `parent` and `box` per non-empty cell."""
        point, cell = col("point"), col("cell")
        cell_stats = cell_points.groupBy("cell").agg(
            count("*").alias("size"),
            struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
            struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
        )
        is_small = col("size") <= self.thresholds.leaf_size
        is_leaf = is_small | (cell["level"] == self.last_level)
        return cell_stats.select(
            "cell",
            _build_cell_key(
                cell["level"] - 1, lambda axis: floor(cell[axis] / SPLIT_FACTOR)
            ).alias("parent"),
            struct("cell", "size", "low", "high", is_leaf.alias("is_leaf")).alias(
                "box"
            ),
        )

    def _edge(self, level: Column) -> Column:
        return self.top_edge_km / F.pow(float(SPLIT_FACTOR), level)


def point_to_bbox(point: Column) -> Column:
    return struct(point.alias("low"), point.alias("high"))


def min_distance_km(box_a: str, box_b: str) -> Column:
    """Return a lower bound on the Euclidean distance between points in two bounding box columns."""
    return _length(
        f"greatest({box_a}.low.{axis} - {box_b}.high.{axis}, {box_b}.low.{axis} - {box_a}.high.{axis}, 0)"
        for axis in AXES
    )


def max_distance_km(box_a: str, box_b: str) -> Column:
    """Return an upper bound on the Euclidean distance between points in two bounding box columns."""
    return _length(
        f"greatest({box_a}.high.{axis} - {box_b}.low.{axis}, {box_b}.high.{axis} - {box_a}.low.{axis})"
        for axis in AXES
    )


def _length(extents: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({extent}, 2)" for extent in extents)))


def _build_cell_key(level: Column, index_for_axis: Callable[[str], Column]) -> Column:
    return struct(
        level.alias("level"), *(index_for_axis(axis).alias(axis) for axis in AXES)
    )
