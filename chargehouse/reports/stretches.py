"""Stretches of road with no charging station within a given distance.

Distance posts describe each road as *branches*, which are polylines without forks. Each branch is
split into short *segments*, and each segment is matched to its nearest station. Consecutive
segments with no station in range are merged into stretches. Lengths come from the posts' metre
marks, so they are also accurate in bends and tunnels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    mode,
    nullif,
    regexp_replace,
    sequence,
    struct,
    upper,
    when,
)

from chargehouse.columns import COORDINATES, COUNTER_ID, STATION_ID
from chargehouse.functions.geo import is_in_country, lv95_to_wgs84
from chargehouse.operators.grid import join_within_radius
from chargehouse.operators.nearest import find_nearest_neighbours
from chargehouse.operators.ordering import with_group_row_number
from chargehouse.operators.screening import (
    first_failure_reason,
    validate_and_deduplicate,
    with_raw_record,
)
from chargehouse.operators.skew import join_skewed
from chargehouse.reports.roads import build_counter_points, build_station_points
from chargehouse.reports.siting import DETOUR_KM
from chargehouse.storage.scratch import materialize
from chargehouse.storage.table import Table

SEGMENT_METRES = 250
# A counter farther than this from every branch of its road is not snapped to that road.
MAX_ROAD_OFFSET_KM = 2.0

DISTANCE_POSTS = Table(
    "road_distance_posts",
    "road string, branch_id bigint, metre int, coordinate_east int, coordinate_nord int",
    key=("branch_id", "metre"),
)

_BRANCH_KEY = ["road", "branch_id"]


def validate_posts(road_posts: DataFrame) -> DataFrame:
    """Deduplicate posts by branch and metre mark, and flag invalid posts with a rejection reason.

    Swapped coordinates are corrected, since the easting exceeds the northing throughout the country.
    Each post gets the most frequent road name in its branch. Posts with conflicting positions for
    the same mark are all rejected; the branch is then interpolated between their neighbours.
    """
    east, north = map(col, COORDINATES)
    corrected_coordinates = [
        when(north > east, b).otherwise(a) for a, b in ((east, north), (north, east))
    ]
    branch_roads = road_posts.groupBy("branch_id").agg(
        mode(_normalize_road_name(), True).alias("road")
    )
    posts = (
        with_raw_record(road_posts)
        .withColumns(dict(zip(COORDINATES, corrected_coordinates)))
        .drop("road")
    )
    posts_with_road = join_skewed(posts, branch_roads, "branch_id", "left").withColumn(
        "mark", struct(*DISTANCE_POSTS.key)
    )
    validation_rules = {
        "no branch or road": col("road").isNotNull(),
        "no metre mark": col("metre").isNotNull(),
        "no position in the country": is_in_country(
            *lv95_to_wgs84(east, north).values()
        ),
    }
    return validate_and_deduplicate(
        posts_with_road, "mark", ["mark", *DISTANCE_POSTS.columns], validation_rules
    ).drop("mark")


def find_stretches_without_charger(
    posts: DataFrame,
    evse_register: DataFrame,
    locations: DataFrame,
    radius_km: float = DETOUR_KM,
) -> DataFrame:
    """Find all stretches that are more than `radius_km` from any station with an EVSE.

    `posts` are the valid rows from `validate_posts`. Each stretch lies on one branch, between the
    marks `from_km` and `to_km`. `farthest_km` is the maximum distance to the nearest charger along
    the stretch, and `stretch_rank` is 1 for a road's longest stretch.
    """
    station_ids = evse_register.dropna(subset=["evse_id"]).select(STATION_ID).distinct()
    stations = build_station_points(
        locations.join(station_ids, STATION_ID)
    ).withColumnRenamed(STATION_ID, "id")
    segments = materialize(
        build_road_segments(posts).withColumn("id", struct("branch_id", "from_metre"))
    )
    segment_distances = segments.join(
        find_nearest_neighbours(segments, stations), "id", "left"
    )
    stretches = _merge_adjacent_segments(
        segment_distances.filter(~(col("distance_km") <= radius_km).eqNullSafe(True))
    )
    order_by = [desc("length_km"), "branch_id", "from_km"]
    ranked = with_group_row_number(stretches, "stretch_rank", ["road"], order_by)
    return ranked.select(
        "road", "stretch_rank", *stretches.drop(*_BRANCH_KEY).columns, "branch_id"
    )


def snap_counters_to_roads(posts: DataFrame, counters: DataFrame) -> DataFrame:
    """Snap each counter to the nearest segment of its road.

    Matched counters get a `branch_id`, `km` and `offset_km`; unmatched counters get a `reason`.
    """
    counters = counters.select(
        COUNTER_ID, _normalize_road_name().alias("road"), *COORDINATES
    )
    counter_points = build_counter_points(counters).select(
        COUNTER_ID, col("road").alias("own_road"), "point"
    )
    road_position = struct(
        F.round("distance_km", 3).alias("offset_km"),
        "branch_id",
        ((col("from_metre") + col("to_metre")) / 2000).alias("km"),
    )
    nearest_positions = (
        join_within_radius(
            counter_points, build_road_segments(posts), MAX_ROAD_OFFSET_KM
        )
        .filter(col("road") == col("own_road"))
        .groupBy(COUNTER_ID)
        .agg(F.min(road_position).alias("place"))
    )
    roads_with_posts = posts.select("road", lit(True).alias("has_posts")).distinct()
    reason = first_failure_reason(
        {
            "no road": col("road").isNotNull(),
            "no position": col(COORDINATES[0]).isNotNull()
            & col(COORDINATES[1]).isNotNull(),
            "its road has no posts": col("has_posts"),
            "too far from its road": col("place").isNotNull(),
        }
    )
    snapped = counters.join(nearest_positions, COUNTER_ID, "left").join(
        roads_with_posts, "road", "left"
    )
    return snapped.select(
        COUNTER_ID,
        "road",
        "place.branch_id",
        "place.km",
        "place.offset_km",
        reason.alias("reason"),
    )


def build_road_segments(posts: DataFrame) -> DataFrame:
    """Split branches into segments from `from_metre` to `to_metre`, with the midpoint as `point`.

    A branch has at most one post per metre, so window partition size is bounded by road length.
    """
    start = col("metre").cast("bigint")
    end = col("next.metre").cast("bigint")
    branch_window = Window.partitionBy("branch_id").orderBy("metre")
    fraction = ((col("from_metre") + col("to_metre")) / 2 - start) / (end - start)
    midpoint = {c: col(c) + fraction * (col("next")[c] - col(c)) for c in COORDINATES}
    segments = (
        posts.withColumn(
            "next", lead(struct(*COORDINATES, "metre")).over(branch_window)
        )
        .dropna(subset=["next"])
        .withColumn(
            "from_metre", explode(sequence(start, end - 1, lit(SEGMENT_METRES)))
        )
        .withColumn("to_metre", least(col("from_metre") + SEGMENT_METRES, end))
        .withColumns(midpoint)
    )
    return build_counter_points(segments).select(
        *_BRANCH_KEY, "from_metre", "to_metre", "point"
    )


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments into stretches using the gaps-and-islands pattern.

    Within a contiguous run, a segment's end minus the cumulative length is constant.
    """
    branch_window = Window.partitionBy(*_BRANCH_KEY).orderBy("from_metre")
    total_length = F.sum(col("to_metre") - col("from_metre"))
    runs = segments.withColumn(
        "run", col("to_metre") - total_length.over(branch_window)
    ).groupBy(*_BRANCH_KEY, "run")
    return runs.agg(
        (total_length / 1000).alias("length_km"),
        (F.min("from_metre") / 1000).alias("from_km"),
        (F.max("to_metre") / 1000).alias("to_km"),
        min_by("point.longitude", "from_metre").alias("from_longitude"),
        min_by("point.latitude", "from_metre").alias("from_latitude"),
        max_by("point.longitude", "from_metre").alias("to_longitude"),
        max_by("point.latitude", "from_metre").alias("to_latitude"),
        F.round(F.max("distance_km"), 3).alias("farthest_km"),
    ).drop("run")


def _normalize_road_name() -> Column:
    """Remove whitespace and uppercase the name, so `a 1` matches `A1`. Blank names become null."""
    return nullif(upper(regexp_replace("road", r"\s", "")), lit(""))
