"""Connected components of a graph given as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from chargehouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node that has an edge (`a`, `b`) to another node.

    A component is identified by one of its nodes. Each iteration uses a new hash seed and maps every
    node to the lowest-hashed node among itself and its neighbours. This shrinks any graph, including
    long chains, by a constant factor on average, so the number of iterations is logarithmic
    (randomised contraction; see Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    leader_mappings = []
    edges = materialize(_normalise_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        leaders = _select_leaders(edges, seed)
        leader_mappings.append(leaders)
        edges = materialize(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            )
        )

    if not leader_mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse so the smaller ones from later iterations are joined first.
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _relabel_nodes(leaders, "component", components)
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `mapping`, keeping unmapped nodes."""
    joined = df.join(mapping.toDF(column, "_name"), column, "left")
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
