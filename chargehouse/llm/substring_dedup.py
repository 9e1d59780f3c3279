"""Substring deduplication using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from chargehouse.llm import counting
from chargehouse.llm.hashing import rabin_karp, mask_complete_windows
from chargehouse.llm.spans import SPANS_TYPE, Spans
from chargehouse.llm.words import split_words

WINDOW_WORDS = 35

_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept_text string"
)


def remove_repeated_windows(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = counting.BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first and repeats within a single document. Adds these columns:

    - `n_words`, `n_removed`: the total and removed word counts.
    - `removed`: the merged removed spans, as zero-based, end-exclusive word offsets.
    - `kept_text`: the text without the removed words and their trailing whitespace.

    A null text has no words and stays null; a text shorter than the window is never changed.
    Duplicate rows count as separate occurrences. `doc_id` is only used for partitioning, so it may
    be null or non-unique. Each task holds about `block_bytes` of text at a time, or a single longer
    text. The hash collision probability per window is about 1e-13 at any corpus size.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    num_blocks = counting.estimate_num_partitions(
        docs_df, octet_length("text"), block_bytes
    )
    block_factory = partial(_WordWindowBlock, window)
    return counting.with_block_results(
        counting.assign_blocks(docs_df, num_blocks),
        block_factory,
        _RESULT_SCHEMA,
        num_blocks,
    )


class _WordWindowBlock:
    def __init__(self, window: int, rows: pa.Table, _side_input: pa.Table):
        self._window, self._rows = window, rows
        self._words = split_words(counting.get_block_texts(rows))
        self._firsts = np.flatnonzero(
            mask_complete_windows(self._words.bounds, window)[0]
        )
        self.fingerprints = rabin_karp(self._words.hashes(), window).take(
            self._firsts, axis=1
        )

    def finish(self, count_magnitudes: np.ndarray) -> pa.Table:
        duplicate_starts = self._firsts[count_magnitudes > 0]
        removed_spans = Spans.merged(
            duplicate_starts, duplicate_starts + self._window, self._words.bounds
        )
        kept_texts = (
            self._in_bytes(removed_spans).cut_from(self._words.data).view(pa.string())
        )
        is_null = counting.get_block_texts(self._rows).is_null().to_numpy()
        return pa.table(
            {
                "row": self._rows["row"],
                "n_words": np.diff(self._words.bounds),
                "n_removed": removed_spans.total_lengths(),
                "removed": removed_spans.per_text(),
                "kept_text": kept_texts.take(
                    pa.array(np.arange(len(kept_texts)), mask=is_null)
                ),
            }
        )

    def _in_bytes(self, spans: Spans) -> Spans:
        """Convert word spans to byte spans that extend to the next kept word or the end of text."""
        words = self._words
        next_word_starts = np.append(words.starts, len(words.data))[spans.ends]
        ends = np.minimum(next_word_starts, words.byte_bounds[spans.owners + 1])
        return Spans(words.starts[spans.starts], ends, spans.owners, words.byte_bounds)
