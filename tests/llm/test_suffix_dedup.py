import pytest

from chargehouse.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_bytes
from chargehouse.llm.suffix_index import SuffixIndex
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def assert_matches_brute_force(result_df, texts, length):
    rows = result_df.collect()
    assert sorted(map(repr, (row.text for row in rows))) == sorted(map(repr, texts))
    encoded = [(row.text or "").encode() for row in rows]
    for row, data, mask in zip(
        rows, encoded, brute_force.mark_repeated_windows(encoded, length)
    ):
        assert (row.n_bytes, row.n_removed) == (len(data), sum(mask))
        assert list(map(tuple, row.removed)) == brute_force.find_marked_spans(mask)
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def make_corpus() -> list[str | None]:
    at_threshold = generate_text(1, 100)[:400]
    below_threshold = generate_text(2, 100)[:399]
    passage = generate_text(3, 120)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(
            f"{generate_text(10 + n, 3 * n)}{passage[n:]}{generate_text(60 + n, 50)}"
            for n in range(40)
        ),
        *(
            replace_random_words(generate_text(4, 500), n_edits, seed=n_edits)
            for n_edits in range(8)
        ),
        *(f"ä{generate_text(5, 90)}ä", f"Ĥ{generate_text(5, 90)}ö"),
        *(
            "y" * 400,
            "z" * 401,
            "ab" * 201,
            f"{generate_text(6, 80)}|{generate_text(6, 80)}",
        ),
    ]


@pytest.mark.parametrize(
    "length, batches, block_bytes", [(400, 4, 2**21), (32, 3, 5000)]
)
def test_matches_brute_force(spark, small_batches, length, batches, block_bytes):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, make_corpus()), length, batches, block_bytes
    )
    assert_matches_brute_force(result_df, make_corpus(), length)


def test_handles_duplicate_rows_null_and_duplicate_ids_and_long_text(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        generate_text(2, 99),
        generate_text(2, 99),
        generate_text(3, 99),
        generate_text(4, 99),
        long_text,
        long_text[70_000:71_000],
    ]
    docs_df = make_documents_df(spark, texts, ids=[1, 1, 1, None, None, 2])
    assert_matches_brute_force(
        remove_repeated_bytes(docs_df, batches=1, block_bytes=50_000), texts, 400
    )


def test_reopened_index_merges_equal_sized_levels_and_matches_full_build(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, make_corpus())
    level_sizes = []
    for batch in range(6):
        incremental_index = SuffixIndex(spark, str(tmp_path / "grown"), shards=3)
        incremental_index.add(docs_df.filter(docs_df["doc_id"] % 6 == batch))
        level_sizes.append(list(incremental_index.levels))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4], [2, 4]]

    full_index = SuffixIndex(spark, str(tmp_path / "whole"), shards=1)
    full_index.add(docs_df)
    assert_rows_equal(incremental_index.matches(), full_index.matches())
    assert_matches_brute_force(
        remove_indexed_repeats(docs_df, incremental_index), make_corpus(), 400
    )


def test_index_ignores_incomplete_batch_and_rejects_mismatched_layout(spark, tmp_path):
    (tmp_path / "length-400-shards-2" / "batch-000000001-stopped").mkdir(parents=True)
    index = SuffixIndex(spark, str(tmp_path), shards=2)
    assert index.levels == {} and index.matches().isEmpty()
    with pytest.raises(ValueError, match="was built as"):
        SuffixIndex(spark, str(tmp_path), shards=5)
