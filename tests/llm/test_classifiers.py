import random

import numpy as np
from pyspark.sql.functions import col

from chargehouse.llm.language_id import fit_language_model, identify_languages
from chargehouse.llm.quality_classifier import fit_quality_model, score_quality
from chargehouse.llm.sampling import SampleLimits, sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

# Synthetic languages. Those in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en er lig hed øj",
    "sv": "sk en er lig het ök",
    "es": "ra do co mente ción ll",
    "pt": "ra do co mente ção lh",
    "xx": "жи ва ло ку",
}


def generate_language_text(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def page(seed: int) -> tuple[str, int]:
    """Return synthetic text with label 1, or a deliberately corrupted version with label 0."""
    text = generate_text(seed, 20 + seed % 200)
    corrupted_texts = [
        text.replace(" ", "$$$ "),
        " ".join(f"{word} " * 9 for word in text.split()[:12]),
    ]
    return (corrupted_texts[seed % 8], 0) if seed % 8 < 2 else (text, 1)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id bigint, label int")


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    texts = [generate_text(seed, 10) for seed in range(200)] + ["x" * 5000, None]
    docs = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, ((n, n // 190) for n in range(202)))
    sample = sample_labelled_documents(
        docs, labels_df, SampleLimits(rows=300, text_bytes=2000)
    )
    assert 1900 < sum(map(len, sample["text"].to_pylist())) <= 2000
    assert set(sample["text"].to_pylist()) < set(texts)
    assert sample == sample_labelled_documents(
        docs.union(docs).repartition(7), labels_df, SampleLimits(300, 2000)
    )
    balanced_sample = sample_labelled_documents(
        docs, labels_df, SampleLimits(rows=20), balanced=True
    )
    assert len(balanced_sample) == 20 and sum(balanced_sample["label"].to_pylist()) >= 5


def test_quality_model_generalizes_and_scores_edge_cases(spark):
    texts, labels = zip(*map(page, range(600)))
    invalid_labels = [(None, 1), (401, None), (402, 7), (10**6, 0)]
    docs = make_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    )
    model = fit_quality_model(
        docs, make_labels_df(spark, [*enumerate(labels[:400]), *invalid_labels])
    )
    rows = collect_sorted_by_id(score_quality(docs, model))
    assert (
        np.mean([row.predicted == label for row, label in zip(rows, labels)][400:])
        >= 0.98
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert rows[600].score == rows[601].score and rows[-1].predicted == 1
    assert rows == collect_sorted_by_id(score_quality(docs.repartition(5), model))


def test_quality_score_accounts_for_end_of_long_text(spark):
    texts, labels = zip(*map(page, range(100)))
    model = fit_quality_model(
        make_documents_df(spark, texts), make_labels_df(spark, enumerate(labels))
    )
    corrupted_text = generate_text(1, 20_000) + generate_text(2, 100_000).replace(
        " ", "$$$ "
    )
    assert (
        score_quality(make_documents_df(spark, [corrupted_text]), model)
        .first()
        .predicted
        == 0
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    docs = make_documents_df(spark, ["some text", None])
    model = fit_quality_model(docs, make_labels_df(spark, []))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]


def test_distinguishes_languages_within_same_family(spark):
    languages = list(SYLLABLES) * 60
    texts = [
        generate_language_text(language, seed)
        for seed, language in enumerate(languages)
    ]
    docs = make_documents_df(
        spark, [*texts, None, "123", "abc"], lang=[*languages, "zz", "zz", None]
    )
    model = fit_language_model(docs.filter(col("doc_id") >= 100))
    languages_by_family = {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ["da", "sv"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }

    long_text = f"{generate_language_text('da', 1, 5000)} {generate_language_text('pt', 2, 150_000)}"
    holdout_df = make_documents_df(
        spark, [*texts[:100], long_text, None, "", "12 + 3 = 🙂²", "東京"]
    )
    rows = collect_sorted_by_id(identify_languages(holdout_df, model))
    assert [row.lang_pred for row in rows[:-1]] == [
        *languages[:100],
        "pt",
        "und",
        "und",
        "und",
    ]
    assert rows[-1].lang_pred in SYLLABLES and rows[-2].score == 0
    assert all(0.5 < row.score <= 1 for row in rows[:100])


def test_language_model_handles_single_language_and_empty_training_set(spark):
    docs = make_documents_df(spark, ["abc", "xyz"], lang=["en", None])
    assert identify_languages(docs, fit_language_model(docs)).first().lang_pred == "en"
    assert (
        identify_languages(docs, fit_language_model(docs.limit(0))).first().lang_pred
        == "und"
    )
