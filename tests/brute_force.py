"""Brute-force reference implementations of the distributed operators."""

import math
from collections.abc import Hashable, Iterable, Mapping

Position = tuple[float, float]


def distance_km(a: Position, b: Position) -> float:
    sin_half_dlon, sin_half_dlat = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) for axis in (0, 1)
    )
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def greedy_max_coverage(
    coverage: Mapping[str, set], weights: Mapping, max_picks: int
) -> list[tuple]:
    """Return (rank, candidate, new item count, marginal gain, cumulative gain) per greedy pick."""
    uncovered, selected, total_gain = set(weights), [], 0
    while coverage and len(selected) < max_picks:
        gains = {
            name: sum(weights[i] for i in items & uncovered)
            for name, items in coverage.items()
        }
        best = min(gains, key=lambda name: (-gains[name], name))
        if gains[best] == 0:
            break
        total_gain += gains[best]
        selected.append(
            (
                len(selected) + 1,
                best,
                len(coverage[best] & uncovered),
                gains[best],
                total_gain,
            )
        )
        uncovered -= coverage[best]
    return selected
