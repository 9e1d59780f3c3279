"""Scan documents for license notices and SPDX identifier tags."""

import re
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargehouse.llm.batches import (
    BatchResults,
    to_list_array,
    to_struct_array,
    map_text_batches,
)
from chargehouse.llm.license_expressions import (
    UNKNOWN_PERMISSIVENESS,
    LicenseEvaluation,
    evaluate_expression,
    get_permissiveness,
)
from chargehouse.llm.phrases import Matches, PhraseFinder, tokenize_phrase

# Notice phrases mapped to license labels. The base notices are the most common restrictions.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    **BASE_NOTICES,
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "into the public domain": "public-domain",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
MALFORMED_TAG = "malformed-tag"

_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR = re.compile(r"[ \t]*:?")
_RESULT_SCHEMA = """
    n_words bigint,
    notices array<struct<phrase: string, label: string, word: bigint, start: bigint, end: bigint>>,
    labels array<string>,
    score double
"""


def scan_licenses(
    docs_df: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Find the `notices` and all `SPDX-License-Identifier` tags in one pass over each text.

    Matching ignores case and punctuation; see the `phrases` module. Adds these columns:

    - `n_words`: the word count.
    - `notices`: every phrase match, with its label (null for a tag), the zero-based index of its
      first word, and its character offsets in the original text.
    - `labels`: the distinct, sorted labels of the notices and of the licenses named in tags.
    - `score`: permissiveness from 0 to 1; see `license_expressions`. All license terms in a text
      apply, so the most restrictive one sets the score. A notice nested in a longer notice or in a
      tag's expression is not scored separately.

    A text with no license terms, including a null or empty one, scores 0.5. So does a tag whose
    expression cannot be parsed, which is labeled `malformed-tag`. Rows are scored independently.
    """
    phrases = {
        " ".join(tokenize_phrase(phrase)): (phrase, label)
        for phrase, label in notices.items()
    }
    if "" in phrases:
        raise ValueError("A notice needs at least one word.")
    return map_text_batches(
        docs_df,
        _RESULT_SCHEMA,
        partial(_LicenseScanner, {**phrases, _SPDX_TAG: (_SPDX_TAG, None)}),
    )


class _LicenseScanner:
    def __init__(self, phrases: Mapping[str, tuple[str, str | None]]):
        self._finder = PhraseFinder(phrase.split(" ") for phrase in phrases)
        self._phrases, self._labels = zip(*phrases.values())

    def __call__(self, texts: pa.Array) -> BatchResults:
        matches = self._finder.find(texts)
        word_offsets = matches.words.bounds
        match_offsets = np.searchsorted(matches.ends, word_offsets, "right")
        char_starts, char_ends = matches.character_spans(matches.starts, matches.ends)
        notices = to_struct_array(
            phrase=pa.array(self._phrases).take(matches.phrases),
            label=pa.array(self._labels, pa.string()).take(matches.phrases),
            word=matches.starts - np.repeat(word_offsets[:-1], np.diff(match_offsets)),
            start=char_starts,
            end=char_ends,
        )
        lowercase_text = matches.words.data.tobytes().decode("latin-1")
        results = [
            self._terms(matches, range(*match_range), lowercase_text[start:end], start)
            for match_range, (start, end) in zip(
                pairwise(match_offsets), pairwise(matches.words.byte_bounds)
            )
        ]
        return {
            "n_words": np.diff(word_offsets),
            "notices": to_list_array(notices, match_offsets),
            "labels": [sorted(labels) for labels, _ in results],
            "score": [
                min(scores, default=UNKNOWN_PERMISSIVENESS) for _, scores in results
            ],
        }

    def _terms(
        self, matches: Matches, match_indices: range, text: str, text_offset: int
    ) -> tuple[set[str], list[float]]:
        """Return the labels and per-term permissiveness of the text at byte `text_offset`."""
        labels, scores, covered_until = set(), [], 0
        for match_idx in sorted(
            match_indices, key=lambda i: (matches.starts[i], -matches.ends[i])
        ):
            label = self._labels[matches.phrases[match_idx]]
            end = matches.words.ends[matches.ends[match_idx] - 1] - text_offset
            evaluation = (
                _evaluate_notice(label, end) if label else _evaluate_spdx_tag(text, end)
            )
            labels |= evaluation.licenses
            if evaluation.end > covered_until:
                scores.append(evaluation.freedom)
                covered_until = evaluation.end
        return labels, scores


def _evaluate_notice(label: str, end: int) -> LicenseEvaluation:
    return LicenseEvaluation(frozenset([label]), get_permissiveness(label), end)


def _evaluate_spdx_tag(text: str, end: int) -> LicenseEvaluation:
    return evaluate_expression(
        text, _TAG_SEPARATOR.match(text, end).end()
    ) or _evaluate_notice(MALFORMED_TAG, end)
