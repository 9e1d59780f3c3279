"""Greedy maximum coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, struct

from chargehouse.operators.frames import union_all
from chargehouse.storage.scratch import materialize


def greedy_cover(coverage: DataFrame, max_picks: int) -> DataFrame:
    """Repeatedly select the candidate that covers the most uncovered weight.

    `coverage` has one row per `candidate` and covered `item`, with the item's positive `weight` and
    the number of entities it represents (`size`). Ties go to the smallest candidate. Returns at most
    `max_picks` rows of `pick_no`, `candidate`, `new_size`, `new_weight` and `total_weight`.

    The result matches the sequential greedy algorithm but needs far fewer iterations. Marginal gains
    never increase, so a candidate that ranks first for all of its items keeps its gain until it is
    selected. All such candidates are selected in the same iteration and sorted by gain at the end.
    """
    selected = []
    for _ in range(max_picks):
        coverage = materialize(coverage)
        locally_best = materialize(_find_locally_best_candidates(coverage))
        selected.append(locally_best)
        best_gain = locally_best.agg(F.max("new_weight")).first()[0]
        if best_gain is None:
            break
        # Stop early: later candidates rank below this iteration's best, which counts as one more pick.
        if (
            union_all(selected).filter(col("new_weight") > best_gain).count() + 1
            >= max_picks
        ):
            break
        covered_items = coverage.join(locally_best, "candidate", "left_semi").select(
            "item"
        )
        coverage = coverage.join(covered_items, "item", "left_anti")
    return _select_top_candidates(union_all(selected), max_picks)


def _find_locally_best_candidates(coverage: DataFrame) -> DataFrame:
    gains = coverage.groupBy("candidate").agg(
        F.sum("weight").alias("new_weight"), F.sum("size").alias("new_size")
    )
    priority = struct(-col("new_weight"), "candidate", "new_weight", "new_size")
    return (
        coverage.join(gains, "candidate")
        .groupBy("item", "weight")
        .agg(F.min(priority).alias("best"))
        .groupBy("best.candidate", "best.new_weight", "best.new_size")
        .agg(F.sum("weight").alias("won"))
        .filter(col("won") == col("new_weight"))
        .drop("won")
    )


def _select_top_candidates(selected: DataFrame, max_picks: int) -> DataFrame:
    order_by = [desc("new_weight"), asc("candidate")]
    rank_window = Window.orderBy(*order_by)
    return (
        selected.orderBy(*order_by)
        .limit(max_picks)
        .select(
            row_number().over(rank_window).alias("pick_no"),
            "candidate",
            "new_size",
            "new_weight",
            F.sum("new_weight").over(rank_window).alias("total_weight"),
        )
    )
