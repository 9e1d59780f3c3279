"""Brute-force reference implementations of the text operators, using in-memory lists."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

Texts = Sequence[str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items: Sequence, width: int) -> list[Sequence]:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def mark_repeated_windows(
    sequences: Sequence[Sequence], width: int
) -> list[list[bool]]:
    """Return a mask per sequence, flagging items covered by a window that occurs more than once."""
    counts = Counter(
        window for items in sequences for window in sliding_windows(items, width)
    )
    masks = [[False] * len(items) for items in sequences]
    for items, mask in zip(sequences, masks):
        for start, window in enumerate(sliding_windows(items, width)):
            if counts[window] > 1:
                mask[start : start + width] = [True] * width
    return masks


def find_marked_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_marked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def get_shingles(text: str | None, width: int = 5) -> set:
    tokens = words(lower(text))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_jaccard_pairs(
    texts: Texts, width: int = 5, threshold_pct: int = 75
) -> list[tuple[int, ...]]:
    """Return (index a, index b, intersection size, union size) for each pair of similar texts.

    Exact duplicates are represented by their first occurrence only.
    """
    shingle_sets = {texts.index(text): get_shingles(text, width) for text in texts}
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    ]
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def find_jaccard_clusters(
    texts: Texts, width: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int, int]]:
    """Return (index, shingle count, smallest index in its connected component) for each text."""
    shingle_sets, cluster_ids = [get_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (i, len(shingle_sets[i]), cluster_id)
        for i, cluster_id in enumerate(cluster_ids)
    ]
