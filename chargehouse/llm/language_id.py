"""Two-stage language identification: first the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs), one per pair of
classes. An SVM within a family is trained on only its two languages, so it can weight the few
character n-grams that distinguish closely related languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargehouse.llm.batches import (
    BatchResults,
    offsets_to_row_indices,
    iter_slices,
    map_text_batches,
)
from chargehouse.llm.hashing import hash_character_ngrams, code_points
from chargehouse.llm.sampling import SampleLimits, sample_labelled_documents
from chargehouse.llm.sharing import broadcast_with_code

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "rm", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_BUCKET_BITS = 12
_CHARACTER_WIDTHS = range(1, 4)
_EPOCHS = 10


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of `classes`, in `combinations` order."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fitted(
        cls, features: np.ndarray, rows_by_class: Mapping[str, list[int]], cost: float
    ):
        """Fit the classifier, given each class's row indices into `features`."""
        classes = sorted(rows_by_class)
        svm_weights = [
            _fit_svm(features, rows_by_class[a], rows_by_class[b], cost)
            for a, b in combinations(classes, 2)
        ]
        return cls(
            np.array(classes, object), np.reshape(svm_weights, (-1, features.shape[1]))
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predict the class with the most votes, and return it with its lowest pairwise confidence.

        Ties are broken by higher confidence, then by class name.
        """
        votes = np.zeros((len(self.classes), len(features)))
        confidence = np.ones_like(votes)
        pairs = combinations(range(len(self.classes)), 2)
        for pair, margins in zip(pairs, np.einsum("mf,df->md", self.weights, features)):
            for class_index, margin in zip(pair, (margins, -margins)):
                votes[class_index] += margin > 0
                confidence[class_index] = np.minimum(
                    confidence[class_index], 0.5 + 0.5 * np.tanh(2 * margin)
                )
        predicted = np.argmax(votes + confidence / 2, axis=0)
        return self.classes[predicted], confidence[predicted, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def __call__(self, texts: pa.Array) -> BatchResults:
        features, has_letter = _build_ngram_profiles(texts)
        families = np.full(len(texts), UNDETERMINED, object)
        languages = families.copy()
        scores = np.zeros(len(texts))
        if self.languages:
            families[has_letter], scores[has_letter] = self.families.decide(
                features[has_letter]
            )
        for family, classifier in self.languages.items():
            in_family = has_letter & (families == family)
            languages[in_family], confidence = classifier.decide(features[in_family])
            scores[in_family] *= confidence
        return {"family_pred": families, "lang_pred": languages, "score": scores}


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on a class-balanced sample within `limits`.

    Allow for a few hundred rows per language. `cost` is the SVM penalty for margin violations (C).
    Rows with a null id or language, or without letters, are ignored. If no rows remain, the model
    always predicts `und`. Training is deterministic for the same input rows.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(docs, labels, limits, balanced=True)
    features = np.empty((len(sample), 2**_BUCKET_BITS), np.float32)
    has_letter = np.empty(len(sample), bool)
    offset = 0
    for texts in iter_slices(sample["text"].combine_chunks()):
        rows = slice(offset, offset := offset + len(texts))
        features[rows], has_letter[rows] = _build_ngram_profiles(texts)

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    hierarchy: dict[str, dict[str, list[int]]] = {}
    for row, language in enumerate(sample["label"].to_pylist()):
        if has_letter[row]:
            rows_by_language = hierarchy.setdefault(
                family_by_language.get(language, language), {}
            )
            rows_by_language.setdefault(language, []).append(row)
    rows_by_family = {
        family: sum(rows_by_language.values(), [])
        for family, rows_by_language in hierarchy.items()
    }
    return LanguageModel(
        OneVsOneClassifier.fitted(features, rows_by_family, cost),
        {
            family: OneVsOneClassifier.fitted(features, rows_by_language, cost)
            for family, rows_by_language in hierarchy.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `family_pred`, `lang_pred` and `score`, the product of both stages' confidence (0 to 1).

    Each text is classified independently and in full, without a shuffle. A null text, or one
    without letters, gets `und` with score 0.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    schema = "family_pred string, lang_pred string, score double"
    return map_text_batches(docs, schema, lambda: broadcast_model.value)


def _build_ngram_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's square-rooted n-gram frequencies (a unit vector) and a has-letter mask."""
    chars, offsets = code_points(texts)
    letters = _normalise_letters(chars)
    counts = np.zeros(len(texts) << _BUCKET_BITS, np.float32)
    for buckets, ngram_offsets in hash_character_ngrams(
        letters, offsets, _CHARACTER_WIDTHS, _BUCKET_BITS
    ):
        flat_indices = (offsets_to_row_indices(ngram_offsets) << _BUCKET_BITS) + buckets
        counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    counts[:, _non_letter_buckets()] = 0
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / totals), np.maximum.reduceat(letters, offsets[:-1]) > ord(
        " "
    )


def _normalise_letters(chars: np.ndarray) -> np.ndarray:
    """Lowercase the letters and replace all other characters with spaces."""
    lookup = np.bincount(chars).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        character = chr(code_point)
        lookup[code_point] = ord(character.lower()[0] if character.isalpha() else " ")
    return lookup.take(chars)


def _non_letter_buckets() -> list[int]:
    """Return the buckets of letterless n-grams, which would let punctuation dominate the features."""
    spaces = np.full(_CHARACTER_WIDTHS.stop, ord(" "), np.uint32)
    ngrams = hash_character_ngrams(
        spaces, np.array([0, len(spaces)]), _CHARACTER_WIDTHS, _BUCKET_BITS
    )
    return [buckets[0] for buckets, _ in ngrams]


def _fit_svm(
    features: np.ndarray,
    positive_rows: list[int],
    negative_rows: list[int],
    cost: float,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss on unit vectors, using dual coordinate descent.

    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008.
    """
    examples = [(row, 1) for row in positive_rows] + [
        (row, -1) for row in negative_rows
    ]
    duals = [0.0] * len(examples)
    weights = np.zeros(features.shape[1], np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            row, label = examples[i]
            dual = min(
                max(duals[i] + 1 - label * float(weights @ features[row]), 0), cost
            )
            if dual != duals[i]:
                weights += (dual - duals[i]) * label * features[row]
                duals[i] = dual
    return weights
