import numpy as np
import pytest

from chargehouse.llm.hashing import rabin_karp
from chargehouse.llm.substring_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def assert_matches_brute_force(result_df, texts, window):
    rows = result_df.collect()
    assert sorted(map(repr, (row.text for row in rows))) == sorted(map(repr, texts))
    tokenized = [brute_force.words(row.text) for row in rows]
    for row, words, mask in zip(
        rows, tokenized, brute_force.mark_repeated_windows(tokenized, window)
    ):
        assert (row.n_words, row.n_removed) == (len(words), sum(mask))
        assert list(map(tuple, row.removed)) == brute_force.find_marked_spans(mask)
        assert brute_force.words(row.kept_text) == [
            w for w, is_removed in zip(words, mask) if not is_removed
        ]


def test_rolling_hash_is_position_independent():
    symbols = np.random.default_rng(1).integers(2**64, size=(2, 40), dtype=np.uint64)
    hashes = rabin_karp(np.hstack([symbols, symbols[:, 3:20]]), 10)
    assert (hashes[:, 3:11] == hashes[:, 40:48]).all()
    assert len(set(hashes[0, :40])) == 40


@pytest.mark.parametrize("window, block_bytes", [(35, 2**22), (35, 3000), (1, 10_000)])
def test_matches_brute_force(spark, small_batches, window, block_bytes):
    passage = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + n, n)}\n{passage}\t{generate_text(50 + n, 2 * n)}"
            for n in range(30)
        ),
        f"a {below_threshold} b",
        f"c {below_threshold} d",
        passage.upper(),
        f"{generate_text(3, 40)} between {generate_text(3, 40)}",
        "again " * 35,
        "more " * 36,
        generate_text(4, 400),
        replace_random_words(generate_text(4, 400), 5, seed=1),
    ]
    result_df = remove_repeated_windows(
        make_documents_df(spark, texts), window, block_bytes
    )
    assert_matches_brute_force(result_df, texts, window)


def test_windows_do_not_cross_document_boundaries(spark):
    texts = ["a b", "c d", "a b c d", "c d a b"]
    result_df = remove_repeated_windows(
        make_documents_df(spark, texts, ids=[1] * 4), window=3
    )
    assert [row.n_removed for row in result_df.collect()] == [0] * 4


def test_preserves_whitespace_in_kept_text(spark):
    texts = [" keep\n\nx y z\tthis  too ", "x  y\nz", "  untouched\r\n", None]
    rows = collect_sorted_by_id(
        remove_repeated_windows(make_documents_df(spark, texts), window=3)
    )
    assert [row.kept_text for row in rows] == [
        " keep\n\nthis  too ",
        "",
        "  untouched\r\n",
        None,
    ]


def test_handles_duplicate_rows_null_ids_and_text_exceeding_block_size(spark):
    long_text = generate_text(1, 150_000, vocabulary=10**6)
    texts = [
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 50),
        generate_text(4, 50),
        long_text,
        long_text[500_000:501_000],
    ]
    docs_df = make_documents_df(spark, texts, ids=[1, 1, 1, None, None, 2])
    assert_matches_brute_force(
        remove_repeated_windows(docs_df, block_bytes=100_000), texts, 35
    )


def test_texts_are_shuffled_only_once(spark, tiny_data):
    result_df = remove_repeated_windows(
        spark.read.parquet(f"{tiny_data}/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan parquet") == 1
