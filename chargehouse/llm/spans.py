"""Half-open intervals over the words or bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chargehouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint intervals over a flat array that `text_bounds` splits into texts.

    `owners` holds the index of the text that contains each interval.
    """

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def merged(
        cls, starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
    ) -> "Spans":
        """Merge overlapping and adjacent intervals, without merging across text boundaries."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = np.searchsorted(text_bounds, starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            starts[is_new_span],
            max_ends[np.roll(is_new_span, -1)],
            text_indices[is_new_span],
            text_bounds,
        )

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(len(self.text_bounds)))

    def total_lengths(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.diff(lengths_to_offsets(self.ends - self.starts)[self.bounds])

    def mask(self) -> np.ndarray:
        """Return a boolean mask over the flat array that is true inside the spans."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=self.text_bounds[-1])
        return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return each text's bytes with the spans removed."""
        return to_binary_array(
            data[~self.mask()],
            self.text_bounds - lengths_to_offsets(self.total_lengths()),
        )

    def per_text(self) -> pa.Array:
        """Return a `SPANS_TYPE` column with offsets relative to the start of each text."""
        text_starts = self.text_bounds[self.owners]
        return to_list_array(
            to_struct_array(
                start=self.starts - text_starts, end=self.ends - text_starts
            ),
            self.bounds,
        )
