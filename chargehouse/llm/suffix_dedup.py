"""Deduplication of long byte substrings using a log-structured set of suffix arrays."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct, when, xxhash64

from chargehouse.llm import counting
from chargehouse.llm.batches import flatten_bytes
from chargehouse.llm.hashing import rabin_karp
from chargehouse.llm.shuffles import releasing_shuffles
from chargehouse.llm.spans import SPANS_TYPE, Spans
from chargehouse.llm.suffix_index import DEFAULT_MIN_LENGTH, SuffixIndex, hash_contexts
from chargehouse.operators.skew import join_skewed
from chargehouse.storage.scratch import materialize, new_scratch_path

BATCHES = 4
BLOCK_BYTES = 2 * 2**20

_SUFFIXES_PER_SHARD = 100_000
_WINDOWS_PER_SHARD = 1_000_000
_BYTE_HASHES = np.random.default_rng(0).integers(2**64, size=(2, 256), dtype=np.uint64)
_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs_df: DataFrame,
    min_length: int = DEFAULT_MIN_LENGTH,
    batches: int = BATCHES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8, and substrings never cross document boundaries. All occurrences are
    removed, including the first, overlapping ones and repeats within a document. Adds these columns:

    - `n_bytes`, `n_removed`: the total and removed byte counts.
    - `removed`: the merged removed spans, as zero-based, end-exclusive byte offsets.
    - `kept_bytes`: the remaining text, as binary because a span may split a multi-byte character.

    Documents are added to a new `SuffixIndex` in `batches` batches, which does not affect the
    result. A null text is treated as empty, and a text shorter than `min_length` is never changed.
    Duplicate rows count as separate occurrences. `doc_id` may be null or shared by different texts.
    Each task holds about `block_bytes` of text at a time, or a single longer text.
    """
    if batches < 1:
        raise ValueError("At least one batch is needed.")
    spark = docs_df.sparkSession
    num_shards = counting.estimate_num_partitions(
        docs_df, octet_length("text"), _SUFFIXES_PER_SHARD * min_length // 2
    )
    index = SuffixIndex(
        spark, new_scratch_path(spark, "suffixes"), num_shards, min_length
    )
    for batch_id in range(batches):
        index.add(
            docs_df.where(
                counting.hash_partition_id(counting.document_key(), batches) == batch_id
            )
        )
    return remove_indexed_repeats(docs_df, index, block_bytes)


def remove_indexed_repeats(
    docs_df: DataFrame, index: SuffixIndex, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like `remove_repeated_bytes`, but using an `index` built from exactly these documents."""
    with releasing_shuffles(docs_df.sparkSession):
        contexts_df = _find_candidate_contexts(index.matches())
    num_windows_to_verify = when(
        ~col("certain"), col("end") - col("start") - index.min_length + 1
    )
    num_shards = counting.estimate_num_partitions(
        contexts_df, num_windows_to_verify, _WINDOWS_PER_SHARD
    )
    num_blocks = counting.estimate_num_partitions(
        docs_df, octet_length("text"), block_bytes
    )
    side_input_df = contexts_df.withColumn(
        "block", counting.hash_partition_id(col("key"), num_blocks)
    )
    block_factory = partial(_ByteWindowBlock, index.min_length)
    return counting.with_block_results(
        counting.assign_blocks(docs_df, num_blocks),
        block_factory,
        _RESULT_SCHEMA,
        num_shards,
        side_input_df,
    )


def _find_candidate_contexts(matches_df: DataFrame) -> DataFrame:
    """Return the contexts that may contain duplicates, with confirmed ones flagged as `certain`.

    A whole context is a confirmed duplicate if another suffix has the same context. When suffixes
    share a prefix (`head`) but differ in context, the match ends partway through, so one copy of
    each such context is verified byte by byte.
    """
    location = struct("key", "start", "end").alias("place")
    matches_df = matches_df.select(xxhash64("head").alias("head"), "context", location)
    context_counts_df = materialize(
        matches_df.groupBy("head", "context").agg(
            count("*").alias("copies"), F.min("place").alias("place")
        )
    )
    duplicates_df = context_counts_df.where(col("copies") > 1)
    confirmed_df = matches_df.join(duplicates_df, ["head", "context"], "left_semi")
    ambiguous_prefixes_df = (
        context_counts_df.groupBy("head").count().where(col("count") > 1)
    )
    unverified_df = join_skewed(
        context_counts_df, ambiguous_prefixes_df, "head", "left_semi"
    )
    return materialize(
        confirmed_df.select(
            "place.*", "context", lit(True).alias("certain")
        ).unionByName(
            unverified_df.select("place.*", "context", lit(False).alias("certain"))
        )
    )


class _ByteWindowBlock:
    """Fingerprints the windows of `length` bytes in a block's unverified contexts."""

    def __init__(self, length: int, rows: pa.Table, contexts: pa.Table):
        self._length, self._rows = length, rows
        self._data, self._bounds = flatten_bytes(counting.get_block_texts(rows))
        starts, ends, is_confirmed = self._locate(contexts)
        self._certain = starts[is_confirmed], ends[is_confirmed]
        starts = starts[~is_confirmed]
        ends = ends[~is_confirmed]

        is_window_start = Spans.merged(starts, ends - length + 1, self._bounds).mask()
        in_context = Spans.merged(starts, ends, self._bounds).mask()
        hashes = rabin_karp(_BYTE_HASHES.take(self._data[in_context], axis=1), length)
        self._firsts = np.flatnonzero(is_window_start)
        self.fingerprints = hashes.compress(is_window_start[in_context], axis=1)

    def finish(self, count_magnitudes: np.ndarray) -> pa.Table:
        duplicate_starts = self._firsts[count_magnitudes > 0]
        starts, ends = self._certain
        removed_spans = Spans.merged(
            np.append(starts, duplicate_starts),
            np.append(ends, duplicate_starts + self._length),
            self._bounds,
        )
        return pa.table(
            {
                "row": self._rows["row"],
                "n_bytes": np.diff(self._bounds),
                "n_removed": removed_spans.total_lengths(),
                "removed": removed_spans.per_text(),
                "kept_bytes": removed_spans.cut_from(self._data),
            }
        )

    def _locate(self, contexts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts' byte offsets within the block, and their `certain` flags.

        Context hashes disambiguate texts that share a key.
        """
        contexts_pdf = contexts.select(
            ["key", "start", "end", "context", "certain"]
        ).to_pandas()
        texts_pdf = self._rows.select(["key"]).to_pandas()
        texts_pdf = texts_pdf.assign(
            origin=self._bounds[:-1], length=np.diff(self._bounds)
        )
        joined_pdf = contexts_pdf.drop_duplicates().merge(texts_pdf, on="key")
        joined_pdf = joined_pdf[joined_pdf["end"] <= joined_pdf["length"]]
        starts, ends = (
            (joined_pdf["origin"] + joined_pdf[col_name]).to_numpy()
            for col_name in ("start", "end")
        )
        is_match = (
            hash_contexts(self._data, starts, ends) == joined_pdf["context"].to_numpy()
        )
        return (
            starts[is_match],
            ends[is_match],
            joined_pdf["certain"].to_numpy(bool)[is_match],
        )
