import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chargehouse.llm.batches import lengths_to_offsets
from chargehouse.llm.jaccard_join import (
    SimilarityConfig,
    TaskSizes,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from chargehouse.llm.tiles import overlap_upper_bounds, compute_bitmap_signatures
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)

SMALL_TASK_SIZES = TaskSizes(block_bytes=20_000, tile_documents=3)


@given(
    st.sets(st.integers(0, 300), min_size=1), st.sets(st.integers(0, 300), min_size=1)
)
def test_bitmap_bound_never_underestimates_overlap(a, b):
    hashes = np.random.default_rng(0).integers(2**64, size=301, dtype=np.uint64)
    bitmaps = compute_bitmap_signatures(
        hashes[[*a, *b]], lengths_to_offsets([len(a), len(b)])
    )
    assert overlap_upper_bounds(
        bitmaps[0], len(a), bitmaps[1:], np.array([len(b)])
    ) >= len(a & b)


def test_bitmap_bound_prunes_disjoint_sets():
    hashes = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    bitmaps = compute_bitmap_signatures(hashes, lengths_to_offsets([500, 500]))
    assert overlap_upper_bounds(bitmaps[0], 500, bitmaps[1:], np.array([500])) < 250


def make_corpus() -> list[str | None]:
    chain_words = generate_text(1, 900, vocabulary=10**6).split()
    boundary_words = generate_text(2, 68, vocabulary=10**6).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("Two Words", "two\nwords", "two words more", "ÉTÉ x", "été x"),
        # 48 of 64 shingles is exactly the 75% threshold, across two size bands; 47 falls below it.
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:52]),
            " ".join(boundary_words[17:]),
        ),
        # A transitive chain of near duplicates whose endpoints share no shingles.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 800, 12)),
        # Near duplicates above and below the threshold, with and without the original text.
        *(
            replace_random_words(generate_text(3, 200), seed % 9, seed)
            for seed in range(45)
        ),
        *(
            replace_random_words(generate_text(4, 200), 2 + seed % 3, seed)
            for seed in range(30)
        ),
        # Texts dominated by one shared passage.
        *(f"{generate_text(5, 60)} {generate_text(100 + n, n)}" for n in range(1, 40)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, sizes",
    [
        (SimilarityConfig(), TaskSizes()),
        (SimilarityConfig(), SMALL_TASK_SIZES),
        (SimilarityConfig(2, 40), SMALL_TASK_SIZES),
    ],
)
def test_matches_brute_force(spark, small_batches, similarity, sizes):
    clusters_df = find_near_duplicate_groups(
        make_documents_df(spark, make_corpus()), similarity, sizes
    )
    assert_rows_equal(
        clusters_df,
        brute_force.find_jaccard_clusters(
            make_corpus(), similarity.width, similarity.percent
        ),
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    texts = make_corpus()
    ids = [*range(len(texts)), None, None]
    docs = make_documents_df(spark, [*texts, "Two Words", "TWO WORDS"], ids)
    pairs_df, members_df = find_similar_pairs(
        docs, sizes=TaskSizes(block_bytes=20_000, tile_documents=16)
    )
    assert_rows_equal(pairs_df, brute_force.find_jaccard_pairs(texts))
    canonical_ids = [
        texts.index(text) if brute_force.words(text) else i
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        members_df, zip(ids, [*canonical_ids, texts.index("Two Words"), None])
    )


def test_empty_input_returns_no_pairs_or_members(spark):
    assert [
        df.collect() for df in find_similar_pairs(make_documents_df(spark, []))
    ] == [[], []]


def test_handles_duplicate_rows_null_ids_column_collisions_and_long_texts(spark):
    text = generate_text(1, 24)
    long_text = generate_text(2, 100_004, vocabulary=10**6)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (None, "alone"),
        (-3, long_text),
        (9, f"{long_text} more"),
    ]
    ids, texts = zip(*rows)
    docs = make_documents_df(
        spark, texts, ids, digest=texts, size=texts, component_id=texts
    )
    expected = [(5, 20, 5), (5, 20, 5), (None, 20, 5), (None, 1, None)]
    assert_rows_equal(
        find_near_duplicate_groups(docs),
        [*expected, (-3, 100_000, -3), (9, 100_001, -3)],
    )
