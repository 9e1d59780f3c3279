"""Vectorized application of BPE merge rules to batches of words."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from chargehouse.llm.batches import lengths_to_offsets


class BpeMerges:
    """The merge rules of a BPE model, as token pairs ordered by rank."""

    def __init__(self, vocabulary: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        rank_by_pair = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(pairs)
        }
        self._never = len(pairs)
        self._pairs = pd.Index(list(rank_by_pair), np.int64)
        self._ranks = np.array([*rank_by_pair.values(), self._never], np.int64)
        self._results = np.array([vocabulary[a + b] for a, b in pairs], np.int32)

    def apply(
        self, tokens: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged tokens and their word offsets. Words must be non-empty.

        Each pass merges the leftmost lowest-ranked pair in every word. A word is finished once it
        has no mergeable pair.
        """
        output = np.full(len(tokens), -1, np.int32)
        tokens, positions = tokens.astype(np.int32), np.arange(
            len(tokens), dtype=np.int32
        )
        is_word_end = np.zeros(len(tokens), bool)
        is_stale = np.ones(len(tokens), bool)
        is_word_end[word_offsets[1:] - 1] = True
        ranks = np.empty(len(tokens), np.int64)
        while len(tokens):
            ranks[is_stale] = self._never
            stale_indices = np.flatnonzero(is_stale & ~is_word_end)
            pair_keys = (
                tokens[stale_indices].astype(np.int64) << 32 | tokens[stale_indices + 1]
            )
            ranks[stale_indices] = self._ranks[self._pairs.get_indexer(pair_keys)]

            word_starts = np.flatnonzero(np.roll(is_word_end, 1))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), word_starts
            )
            can_merge = best_pairs >> 32 < self._never
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
            output[positions[~is_active]] = tokens[~is_active]

            left = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[left], is_word_end[left] = (
                self._results[ranks[left]],
                is_word_end[left + 1],
            )
            is_stale[:], is_active[left + 1] = False, False
            is_stale[left] = is_stale[left - 1] = True
            active_indices = np.flatnonzero(is_active)
            tokens = tokens[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            is_word_end = is_word_end[active_indices]
            is_stale = is_stale[active_indices]
        return output[output >= 0], lengths_to_offsets(output >= 0)[word_offsets]
