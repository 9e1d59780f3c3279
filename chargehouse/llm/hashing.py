"""Rolling hashes over fixed-length windows of words, bytes or characters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chargehouse.llm.batches import lengths_to_offsets

# The multipliers are odd, so they are invertible modulo 2**64.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)


def rabin_karp(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute two hashes of the window starting at each position, from two rows of symbol hashes.

    Each is a polynomial hash of the window's symbols modulo 2**64, computed as a difference of
    prefix sums, so the cost does not depend on `width`. Windows that run past the end hash to 0.
    """
    length = symbols.shape[1]
    hashes = np.zeros((2, length), np.uint64)
    num_windows = length - width + 1
    if num_windows > 0:
        for lane, base in enumerate(MULTIPLIERS):
            prefix_sums = np.zeros(length + 1, np.uint64)
            np.cumsum(symbols[lane] * _powers(base, length), out=prefix_sums[1:])
            window_sums = prefix_sums[width:] - prefix_sums[:num_windows]
            hashes[lane, :num_windows] = window_sums * _powers(
                pow(base, -1, 2**64), num_windows
            )
    return hashes


def mask_complete_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows that fit within their text, and their per-text offsets."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(
        np.tile([True, False], len(window_counts)), run_lengths
    ), lengths_to_offsets(window_counts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and per-text offsets, padding each text with a space at both ends."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    padded = [f" {text.decode(errors='replace')} " for text in raw]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return chars, lengths_to_offsets([len(text) for text in padded])


def hash_character_ngrams(
    chars: np.ndarray, offsets: np.ndarray, widths: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield every n-gram's hash bucket (below `2**bits`) and per-text offsets."""
    hashes = np.ones(len(chars), np.uint32)
    for width in range(1, widths.stop):
        next_chars = chars[width - 1 :]
        hashes ^= hashes >> 15
        hashes[: len(next_chars)] += next_chars
        hashes *= _CHARACTER_MULTIPLIER
        if width in widths:
            is_complete, ngram_offsets = mask_complete_windows(offsets, width)
            yield hashes[is_complete] >> (32 - bits), ngram_offsets


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
