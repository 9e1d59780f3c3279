"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break em\x1fspace\x00nul",
    "ÀÉÎ àéî İstanbul ΟΔΟΣ 東京 🙂 é",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"é{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns: Sequence[str | None],
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. IDs default to 0, 1, 2, ..."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_arrays}
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
