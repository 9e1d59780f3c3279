"""Corpus-wide frequency counting for billions of fingerprints.

Aggregating one row per occurrence and joining back would shuffle many times the corpus size.
Instead, documents are partitioned once into *blocks* of a few megabytes, and fingerprints into
*shards*:

1. Each block pre-aggregates its fingerprints and sends each shard one packed row of distinct keys.
2. Each shard sums the counts and responds to every row with one byte per fingerprint.
3. Each block's texts are cogrouped with its responses, so positions are never shuffled.

This is robust to skew: a fingerprint that makes up a third of the corpus costs its shard only one
entry per block.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from chargehouse.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

BLOCK_BYTES = 4 * 2**20


class Block(Protocol):
    """Interface that an operator implements to process one block of documents."""

    fingerprints: np.ndarray
    """Two rows of 64-bit hashes: the first selects the shard, the second is the key within it."""

    def finish(self, log_counts: np.ndarray) -> pa.Table:
        """Return the block's result, given each fingerprint's `ceil(log2(count))` (0 if unique)."""


def document_key() -> Column:
    """Return `doc_id`, falling back to a hash of the text when it is null."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text"))


def hash_partition_id(key: Column, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def estimate_num_partitions(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return the partition count needed for the total `row_size`, with at least one per core."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(
        -(-total_size // partition_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Return each document's `block` and `key`, with all its columns in the struct `row`."""
    key = document_key()
    return docs.withColumn("text", col("text").cast("string")).select(
        hash_partition_id(key, num_blocks).alias("block"),
        key.alias("key"),
        struct("*").alias("row"),
    )


def get_block_texts(rows: pa.Table) -> pa.ChunkedArray:
    """Extract the texts from rows produced by `assign_blocks`."""
    return pc.struct_field(rows["row"], "text")


def with_block_results(
    blocks: DataFrame,
    block_factory: Callable[[pa.Table, pa.Table], Block],
    schema: str,
    shards: int,
    side_input: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of `schema` to the documents. `finish` must return `row` and those columns."""
    added_schema = StructType.fromDDL(schema)
    row_field = blocks.schema["row"]
    results = process_blocks_with_counts(
        blocks,
        block_factory,
        StructType([row_field, *added_schema]),
        shards,
        side_input,
    )
    passthrough_cols = [
        name
        for name in row_field.dataType.names
        if name.lower() not in added_schema.names
    ]
    return results.select(
        *(results["row"][name].alias(name) for name in passthrough_cols),
        *added_schema.names
    )


def process_blocks_with_counts(
    blocks: DataFrame,
    block_factory: Callable[[pa.Table, pa.Table], Block],
    schema: StructType | str,
    shards: int,
    side_input: DataFrame | None = None,
    key_type: type = np.uint64,
) -> DataFrame:
    """Count fingerprints across all blocks and return the output of each block's `finish`.

    `block_factory` receives a block's rows and the rows of `side_input` with the same `block`. It
    runs twice and must produce the same fingerprints, in any order. Two fingerprints collide only
    if both shard and key match, so the collision risk does not grow with the corpus. A narrower
    `key_type` raises that risk to reduce shuffle size; counts may then be overestimated, but never
    underestimated.
    """
    if side_input is None:
        side_input = blocks.sparkSession.range(0).select(
            col("id").cast("int").alias("block")
        )

    def build_requests(
        group_key: tuple, rows: pa.Table, side_rows: pa.Table
    ) -> pa.Table:
        request = _CountRequest(block_factory(rows, side_rows).fingerprints, shards)
        return request.packed(group_key[0].as_py(), key_type)

    def aggregate_counts(shard_requests: pa.Table) -> pa.Table:
        keys = flatten_bytes(shard_requests["keys"])[0].view(key_type)
        counts, offsets = flatten_bytes(shard_requests["counts"])
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        log_counts = np.ceil(
            np.log2(np.bincount(codes, counts.view(np.uint32)))
        ).astype(np.uint8)
        packed = to_binary_array(log_counts[codes], offsets // 4)
        return shard_requests.select(["block", "shard"]).append_column(
            "magnitudes", packed
        )

    def finish_block(rows: pa.Table, inputs: pa.Table) -> pa.Table:
        is_side_input = pc.field("shard").is_null()
        block = block_factory(rows, inputs.filter(is_side_input))
        log_counts, _ = flatten_bytes(
            inputs.filter(~is_side_input).sort_by("shard")["magnitudes"]
        )
        return block.finish(
            _CountRequest(block.fingerprints, shards).unpacked(log_counts)
        )

    grouped = blocks.groupBy("block")
    requests = grouped.cogroup(side_input.groupBy("block")).applyInArrow(
        build_requests, "block int, shard int, keys binary, counts binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        aggregate_counts, "block int, shard int, magnitudes binary"
    )
    block_inputs = responses.unionByName(side_input, allowMissingColumns=True)
    return grouped.cogroup(block_inputs.groupBy("block")).applyInArrow(
        finish_block, schema
    )


class _CountRequest:
    """A block's distinct fingerprints, ordered by shard and key."""

    def __init__(self, fingerprints: np.ndarray, shards: int):
        shard_hashes, keys = fingerprints
        self._keys, self._codes, self._counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self._shards = np.empty(len(self._keys), np.min_scalar_type(shards))
        self._shards[self._codes] = (shard_hashes >> 32) * shards >> 32
        self._order = np.argsort(self._shards, kind="stable")

    def packed(self, block_id: int, key_type: type) -> pa.Table:
        shard_ids, sizes = np.unique(self._shards, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        return pa.table(
            {
                "block": np.full(len(shard_ids), block_id, np.int32),
                "shard": shard_ids.astype(np.int32),
                "keys": to_binary_array(
                    self._keys[self._order].astype(key_type), offsets
                ),
                "counts": to_binary_array(
                    self._counts[self._order].astype(np.uint32), offsets
                ),
            }
        )

    def unpacked(self, log_counts: np.ndarray) -> np.ndarray:
        """Expand the per-key log counts, given in packed order, to one value per occurrence."""
        per_key = np.empty(len(self._keys), np.uint8)
        per_key[self._order] = log_counts
        return per_key[self._codes]
