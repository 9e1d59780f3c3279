"""Split a batch of texts into words, operating directly on their UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from chargehouse.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

# Lookup tables of the bytes that can be part of a word. Both include all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, where word `i` is `data[starts[i]:ends[i]]`.

    `bounds` holds each text's offset in words, and `byte_bounds` its offset in bytes.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, as an array of shape (2, n_words)."""
        words = to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, distinct_words)), "<u8"
        )
        return digests.reshape(-1, 2)[encoded.indices.to_numpy()].T


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower_case: bool = False
) -> Words:
    """Split each text into maximal runs of `word_bytes`, optionally lowercasing ASCII first."""
    data, byte_bounds = flatten_bytes(texts)
    if lower_case:
        data = _LOWER_CASE.take(data)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data, byte_bounds, in_word, starts, ends, np.searchsorted(starts, byte_bounds)
    )
