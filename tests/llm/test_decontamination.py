import pytest

from chargehouse.llm.decontamination import AUTOMATON_TEXT_BYTES, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

# Synthetic benchmark questions and answers.
QUESTION = (
    "Which river, flowing north, passes the old mill of Zürich before noon each day?"
)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, "The Grey-Water"),
    (10, "passes the old mill of Zürich before noon each day, they say"),
    (None, "nameless item"),
    (3, "?!"),
    (4, None),
    (5, "la la"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def compute_expected_contamination(text):
    words = brute_force.tokenize_words(text)
    mask, matched_ids = [False] * len(words), set()
    for item_id, item_text in BENCHMARK_ITEMS:
        if width := min(len(brute_force.tokenize_words(item_text)), 10):
            item_ngrams = set(
                brute_force.sliding_windows(
                    brute_force.tokenize_words(item_text), width
                )
            )
            for start, ngram in enumerate(brute_force.sliding_windows(words, width)):
                if ngram in item_ngrams:
                    mask[start : start + width] = [True] * width
                    matched_ids.add(item_id)
    return (
        len(words),
        sum(mask),
        brute_force.find_marked_spans(mask),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("automaton_text_bytes", [AUTOMATON_TEXT_BYTES, 70])
def test_matches_brute_force(spark, automaton_text_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        f"Quiz: {QUESTION.replace('river', 'RIVER')} They say... the grey\nwater!",
        QUESTION.upper(),
        "which river flowing north passes the old mill of",
        *("bathe grey waters", "the grey", "water", "nameless_item", "la la la, lala"),
        f"{generate_text(1, 200_000)} {QUESTION}",
    ]
    docs = make_documents_df(spark, texts)
    rows = collect_sorted_by_id(
        find_contamination(docs, make_benchmark_df(spark), 10, automaton_text_bytes)
    )
    for row, text in zip(rows, texts, strict=True):
        spans = [(hit.first_word, hit.end_word) for hit in row.hits]
        assert (
            row.n_words,
            row.n_hit,
            spans,
            row.item_ids,
        ) == compute_expected_contamination(text)
        assert row.contaminated == (row.n_hit > 0)


def test_hit_offsets_refer_to_original_text(spark):
    texts = ["ünïcödé", "🙂 Größe: THE  grey--Water; später la,LA"]
    row = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts).coalesce(1), make_benchmark_df(spark)
        )
    )[1]
    assert [row.text[hit.start : hit.end] for hit in row.hits] == [
        "THE  grey--Water",
        "la,LA",
    ]


def test_empty_benchmark_produces_no_hits(spark):
    [row] = find_contamination(
        make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        14,
        0,
        [],
        False,
    )
