"""Queries that run each operator over a full input table and return a compact result per row.

The data directory holds `documents`, `labels`, `benchmark` and `pages` as `<name>.parquet`. When an
operator produces new text, the query returns its SHA-256 so runs are cheap to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from chargehouse.llm.bpe import encode_texts
from chargehouse.llm.decontamination import find_contamination
from chargehouse.llm.jaccard_join import find_near_duplicate_groups
from chargehouse.llm.language_id import fit_language_model, identify_languages
from chargehouse.llm.licenses import BASE_NOTICES, scan_licenses
from chargehouse.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from chargehouse.llm.quality_rules import apply_quality_rules
from chargehouse.llm.sampling import in_fold
from chargehouse.llm.substring_dedup import remove_repeated_windows
from chargehouse.llm.suffix_dedup import remove_repeated_bytes
from chargehouse.llm.warc_reader import read_archives, resolve_revisits
from chargehouse.llm.warc_writer import write_archives
from chargehouse.storage.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# The holdout set for each classifier, as (fold index, number of folds).
_QUALITY_HOLDOUT = (0, 5)
_LANGUAGE_HOLDOUT = (2, 4)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the corpus tokenizer's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labeled documents, excluding the 20% holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*_QUALITY_HOLDOUT)
    )
    labels_df = labels_df.select("doc_id", col("quality").alias("label"))
    return fit_quality_model(_read_texts(spark, data_dir), labels_df)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once, and summarize each document's result."""
    normalized_text = regexp_replace(
        "kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(trim(normalized_text)).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, and whether it and its host pass the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_rate"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, and whether it was held out from training."""
    scored_df = score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    is_held_out = in_fold(*_QUALITY_HOLDOUT).alias("held_out")
    return scored_df.select("doc_id", is_held_out, "score", "predicted")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    payload_size = length("payload").cast("bigint")
    records_df = (
        read_archives(spark, warc_dir)
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(materialize(records_df), ["page_id", *payload_cols]).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "n_segments",
        "problem",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and summarize each document's result."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, permissiveness score and base notice positions."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    scanned_df = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, and whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*_LANGUAGE_HOLDOUT)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family_pred"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into BPE tokens and decode them back to text."""
    return encode_texts(
        _read_texts(spark, data_dir), tokenizer_path(), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("bigint")
