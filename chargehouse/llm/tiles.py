"""Set similarity join within a tile: filter by bitmap signature, then verify by exact intersection."""

import numpy as np
import pyarrow as pa

from chargehouse.llm.batches import flatten_bytes, offsets_to_row_indices

_BITS_PER_ELEMENT = 4


def find_tile_components(threshold_percent: int, tile: pa.Table) -> pa.Table:
    """Find connected components of rows with Jaccard similarity of at least `threshold_percent`.

    `shingles` holds packed, sorted hashes, and rows with the same `node` are already connected.
    Returns each `node` that gained an edge, with the smallest node in its component as `root`.
    Sets already in the same component are not compared, so a thousand near-duplicates need only
    about a thousand comparisons and output rows.
    """
    sets, sizes, bitmaps = _unpack_tile(tile)
    nodes = tile["node"].to_numpy()
    roots = nodes.copy()

    for row in range(len(sets) - 1):
        others = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        max_overlaps = overlap_upper_bounds(
            bitmaps[row], sizes[row], bitmaps[others], sizes[others]
        )
        candidates = others[
            _meets_jaccard_threshold(
                threshold_percent, max_overlaps, sizes[row] + sizes[others]
            )
        ]
        while len(candidates):
            other, candidates = candidates[0], candidates[1:]
            if _meets_jaccard_threshold(
                threshold_percent,
                _intersection_size(sets[row], sets[other]),
                sizes[row] + sizes[other],
            ):
                min_root, max_root = sorted((roots[row], roots[other]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]

    nodes, first_indices = np.unique(nodes, return_index=True)
    roots = roots[first_indices]
    is_linked = np.isin(roots, roots[roots != nodes])
    return pa.table({"node": nodes[is_linked], "root": roots[is_linked]})


def find_tile_pairs(threshold_percent: int, tile: pa.Table) -> pa.Table:
    """Return all similar pairs of distinct nodes in a tile, with intersection and union sizes."""
    sets, sizes, bitmaps = _unpack_tile(tile)
    nodes, pairs = tile["node"].to_numpy(), []
    for row, node in enumerate(nodes):
        others = np.flatnonzero(nodes > node)
        max_overlaps = overlap_upper_bounds(
            bitmaps[row], sizes[row], bitmaps[others], sizes[others]
        )
        for other in others[
            _meets_jaccard_threshold(
                threshold_percent, max_overlaps, sizes[row] + sizes[others]
            )
        ]:
            overlap = _intersection_size(sets[row], sets[other])
            total_size = sizes[row] + sizes[other]
            if _meets_jaccard_threshold(threshold_percent, overlap, total_size):
                pairs.append((node, nodes[other], overlap, total_size - overlap))
    columns = np.array(pairs, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["left_id", "right_id", "n_shared", "n_union"])


def compute_bitmap_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one bitmap per set, sized for the largest set. Each element flips one bit."""
    n_words = max(_BITS_PER_ELEMENT * int(np.diff(offsets).max()) // 64, 1)
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    word_indices = offsets_to_row_indices(offsets) * n_words + (
        (elements >> 32) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (elements >> 26) % 64)
    return bitmaps.reshape(-1, n_words)


def overlap_upper_bounds(
    bitmap: np.ndarray, size: int, bitmaps: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of one set with each of the others.

    Two bitmaps differ only in bits flipped by elements in the symmetric difference of their sets
    (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    hamming_distances = np.bitwise_count(bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    return np.minimum((size + sizes - hamming_distances) // 2, np.minimum(size, sizes))


def _unpack_tile(tile: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the tile's shingle sets, their sizes and their bitmap signatures."""
    data, offsets = flatten_bytes(tile["shingles"])
    elements = data.view(np.uint64)
    offsets = offsets // 8
    return (
        np.split(elements, offsets[1:-1]),
        np.diff(offsets),
        compute_bitmap_signatures(elements, offsets),
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a)


def _meets_jaccard_threshold(
    threshold_percent: int, overlap: np.ndarray | int, total_size: np.ndarray | int
) -> np.ndarray:
    return 100 * overlap >= threshold_percent * (total_size - overlap)
