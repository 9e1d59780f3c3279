"""Single-pass multi-phrase matching with an Aho-Corasick automaton.

Texts and phrases are normalized the same way: A to Z are lowercased, and every non-alphanumeric
ASCII character is a word separator. Matches cover whole words and map back to the original text.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from chargehouse.llm.batches import lengths_to_offsets, offsets_to_row_indices
from chargehouse.llm.words import ALPHANUMERIC, Words, split_words

_WORD = re.compile(r"[0-9a-z\x80-\xff]+")


def tokenize_phrase(text: str) -> list[str]:
    """Split a phrase into normalized words, with one character per UTF-8 byte."""
    return _WORD.findall(text.encode().lower().decode("latin-1"))


@dataclass(frozen=True)
class Matches:
    """Phrase matches sorted by `ends`, where `phrases[i]` spans words `[starts[i], ends[i])`."""

    words: Words
    phrases: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Convert word spans to start and end character offsets in the original texts."""
        words = self.words
        text_starts = words.byte_bounds[
            np.searchsorted(words.bounds, starts, "right") - 1
        ]
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        text_starts, char_starts, char_ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (text_starts, words.starts[starts], words.ends[ends - 1])
        )
        return [char_starts - text_starts, char_ends - text_starts]


class PhraseFinder:
    """An Aho-Corasick matcher for distinct, non-empty phrases, with IDs assigned in input order."""

    def __init__(self, phrases: Iterable[Sequence[str]]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        lengths = []
        for phrase_id, words in enumerate(phrases):
            self._automaton.add_word(f" {' '.join(words)} ", phrase_id)
            lengths.append(len(words))
        self._automaton.make_automaton()
        self._lengths = np.array(lengths, np.int64)

    def find(self, texts: pa.Array) -> Matches:
        """Return all phrase matches, including overlapping ones."""
        words = split_words(texts, ALPHANUMERIC, lower_case=True)
        normalized_text, word_ends = _join_words(words)
        raw_matches = (
            self._automaton.iter(normalized_text) if len(self._lengths) else ()
        )
        end_offsets, phrase_ids = (
            np.fromiter(chain.from_iterable(raw_matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(word_ends, end_offsets) + 1
        return Matches(words, phrase_ids, ends - self._lengths[phrase_ids], ends)


def _join_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the space-joined words, with extra spaces between texts, and the word end offsets."""
    lengths = words.ends - words.starts
    spaces_before = np.arange(1, len(lengths) + 1) + offsets_to_row_indices(
        words.bounds
    )
    word_bytes = words.data[words.in_word]
    buffer = np.full(
        len(word_bytes) + len(lengths) + len(words.bounds), ord(" "), np.uint8
    )
    buffer[np.arange(len(word_bytes)) + np.repeat(spaces_before, lengths)] = word_bytes
    return (
        buffer.tobytes().decode("latin-1"),
        lengths_to_offsets(lengths)[1:] + spaces_before,
    )
