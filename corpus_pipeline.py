"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing the `labels` and `benchmark` tables. All stages except the last preserve the input
columns, including any extra ones. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from chargehouse.llm.bpe import encode_texts
from chargehouse.llm.decontamination import find_contamination
from chargehouse.llm.jaccard_join import drop_near_duplicates
from chargehouse.llm.quality_classifier import score_quality
from chargehouse.llm.queries import train_quality_model, read_table, tokenizer_path
from chargehouse.llm.substring_dedup import remove_repeated_windows
from chargehouse.storage.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as an empty string.
    """
    scored_df = score_quality(_pack_columns(docs), train_quality_model(spark, sf_dir))
    return _unpack_columns(scored_df.filter(col("predicted") == 1), docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest `doc_id` per cluster.

    Null and empty texts never match other documents and are retained. Identical rows are collapsed
    into one, and rows with a null `doc_id` are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 35 or more words that still occur more than once, and update `n_chars`.

    Documents that lose all their words are dropped, including long duplicate rows. Documents with
    no repeated passage are returned unchanged, even if the ID is null or the text is null or empty.
    """
    deduped_df = remove_repeated_windows(_pack_columns(docs))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("kept_text"))
    filtered_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return _unpack_columns(
        filtered_df, docs.columns, text=col("kept_text"), n_chars=n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are retained."""
    flagged_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter(~col("contaminated")), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and packed `token_ids`. Null and empty texts yield no tokens."""
    return encode_texts(docs, tokenizer_path()).select(
        "doc_id", "n_tokens", "token_ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting all non-text columns in a struct to avoid collisions."""
    return docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("document")
    )


def _unpack_columns(
    df: DataFrame, columns: list[str], **overrides: Column
) -> DataFrame:
    exprs = {"text": col("text"), **overrides}
    return df.select(
        *(exprs.get(name, col("document")[name]).alias(name) for name in columns)
    )
