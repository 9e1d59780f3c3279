"""A fastText-style quality classifier using embeddings of hashed words and character n-grams.

Each document is represented by the mean of its feature embeddings, which a softmax layer maps to
label probabilities (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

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
from chargehouse.llm.hashing import (
    hash_character_ngrams,
    code_points,
    mask_complete_windows,
)
from chargehouse.llm.sampling import SampleLimits, sample_labelled_documents
from chargehouse.llm.sharing import broadcast_with_code
from chargehouse.llm.words import split_words

THRESHOLD = 0.3

_BUCKET_BITS = 18
_CHARACTER_WIDTHS = range(1, 4)
# Pooling weights for character n-grams, words and word bigrams. The latter are far less numerous.
_FEATURE_WEIGHTS = (*(1 for _ in _CHARACTER_WIDTHS), 2, 10)
# All bigrams of two identical words share one bucket, so repetition is detected for any word.
_REPEATED_WORD_BUCKET = 0
_MIN_FEATURE_FREQUENCY = 1e-3
_OUTPUT_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for stochastic gradient descent.

    The learning rate decays linearly to zero. Small samples get more `epochs` to reach `min_steps`.
    """

    dimensions: int = 8
    epochs: int = 6
    min_steps: int = 4000
    learning_rate: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per feature bucket, plus the softmax layer over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray

    def __call__(self, texts: pa.Array) -> BatchResults:
        # The output layer is linear, so embeddings can be projected before mean pooling.
        log_odds = (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(
            np.float64
        )
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for weight, (buckets, offsets) in zip(
            _FEATURE_WEIGHTS, _extract_features(texts), strict=True
        ):
            sums += weight * np.bincount(
                offsets_to_row_indices(offsets), log_odds.take(buckets), len(texts)
            )
            counts += weight * np.diff(offsets)
        return {"score": 0.5 + 0.5 * np.tanh(sums / counts / 2)}


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train the classifier on a sample of the labeled documents, bounded by `limits`.

    `labels_df` has `doc_id` and a `label` of 0 or 1; rows with any other label are ignored.
    Features come from the text only, and training is deterministic. If there are no usable rows,
    the model scores every text 0.5.
    """
    sample = sample_labelled_documents(
        docs_df, labels_df.filter(col("label").isin(0, 1)), limits
    )
    bags = [
        bag
        for texts in iter_slices(sample["text"].combine_chunks())
        for bag in _build_feature_bags(texts)
    ]
    return _train_sgd(
        bags, [int(label) for label in sample["label"].to_pylist()], config
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`: 1 if `score >= threshold`, else 0.

    Each text is scored in full and independently, without a shuffle. Null texts are treated as
    empty. Empty texts still get a score, with features from the space padding added to every text.
    """
    broadcast_model = broadcast_with_code(docs_df.sparkSession, model)
    scored_df = map_text_batches(docs_df, "score double", lambda: broadcast_model.value)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for character n-grams, words and word bigrams."""
    yield from hash_character_ngrams(
        *code_points(texts), _CHARACTER_WIDTHS, _BUCKET_BITS
    )
    words = split_words(texts)
    buckets, alt_buckets = (words.hashes() >> (64 - _BUCKET_BITS)).astype(np.uint32)
    yield buckets, words.bounds
    is_complete, offsets = mask_complete_windows(words.bounds, 2)
    bigrams = np.where(
        buckets == np.roll(buckets, -1),
        _REPEATED_WORD_BUCKET,
        buckets ^ np.roll(alt_buckets, -1),
    )
    yield bigrams[is_complete], offsets


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their weighted counts, normalized to sum to 1."""
    features_by_type = [
        np.split(buckets, offsets[1:-1])
        for buckets, offsets in _extract_features(texts)
    ]
    for text_features in zip(*features_by_type):
        buckets, inverse = np.unique(np.concatenate(text_features), return_inverse=True)
        counts = np.bincount(
            inverse,
            np.repeat(_FEATURE_WEIGHTS, [len(features) for features in text_features]),
        )
        yield buckets, (counts / counts.sum()).astype(np.float32)


def _train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], config: TrainingConfig
) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**_BUCKET_BITS, config.dimensions), np.float32)
    output = np.linalg.qr(rng.standard_normal((config.dimensions, 2), np.float32)).Q

    # Scale updates by inverse feature frequency so that spaces and common letters do not dominate.
    frequencies = np.full(len(embeddings), _MIN_FEATURE_FREQUENCY, np.float32)
    for buckets, weights in bags:
        frequencies[buckets] += weights / len(bags)

    epochs = max(config.epochs, config.min_steps // max(len(bags), 1))
    sample_order = [
        sample_idx for _ in range(epochs) for sample_idx in rng.permutation(len(bags))
    ]
    for step, sample_idx in enumerate(sample_order):
        buckets, weights = bags[sample_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[sample_idx]] -= 1
        error *= config.learning_rate * (1 - step / len(sample_order))
        # Normalize the update so that the mean embedding moves equally for long and short texts.
        step_scales = weights / frequencies.take(buckets)
        embeddings[buckets] = vectors - np.outer(
            step_scales / (step_scales @ weights), output @ error
        )
        output -= (
            _OUTPUT_LEARNING_RATE * np.outer(hidden, error) / (1 + hidden @ hidden)
        )
    return QualityModel(embeddings, output)
