"""Size-bounded sampling of labeled documents for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from chargehouse.operators.skew import join_skewed


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text bytes to collect to the driver for training."""

    rows: int = 4000
    text_bytes: int = 16 * 2**20


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `crc32(doc_id as string) % num_folds` equals `fold`. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits,
    balanced: bool = False,
) -> pa.Table:
    """Return `text` and `label` for a random sample of documents, joined to labels on `doc_id`.

    The sample is deterministic regardless of row order or partitioning. Rows are selected using IDs
    and lengths, so no text is shuffled for the selection. Texts are never truncated; one that would
    exceed the byte limit is skipped. With `balanced`, each label gets an equal share of the sample
    if it has enough rows. Rows with a null ID, text or label are dropped, and duplicates count once.
    """
    texts_df = docs_df.select("doc_id", col("text").cast("string")).dropna()
    texts_df = texts_df.withColumn("ticket", xxhash64("doc_id", "text"))
    sizes_df = texts_df.select("doc_id", "ticket", octet_length("text").alias("size"))
    candidates_df = sizes_df.join(
        labels_df.select("doc_id", "label").dropna(), "doc_id"
    ).distinct()
    sort_key = col("ticket") / 2.0**64 + 0.5
    if balanced:
        candidates_df = join_skewed(
            candidates_df, labels_df.groupBy("label").count(), "label"
        )
        sort_key *= col("count")

    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for row in candidates_df.orderBy(sort_key, "label").take(limits.rows):
        if row.size <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.size
    sampled_hashes = pa.table(
        {"ticket": pa.array([row.ticket for row in sampled_rows], pa.int64())}
    )
    hashes_df = broadcast(docs_df.sparkSession.createDataFrame(sampled_hashes))
    sampled_df = (
        texts_df.join(hashes_df, "ticket", "left_semi")
        .select("ticket", "text")
        .distinct()
    )
    text_by_hash = dict(sampled_df.collect())
    return pa.table(
        {
            "text": pa.array(
                [text_by_hash[row.ticket] for row in sampled_rows], pa.string()
            ),
            "label": [row.label for row in sampled_rows],
        }
    )
