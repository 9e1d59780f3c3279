"""An incremental suffix index, stored as a logarithmic number of sparse suffix arrays.

Of all suffixes that start within a window of `min_length` bytes, only the one with the smallest
hash is indexed (a minimiser; Roberts et al., 2004). Identical windows select the same position, so
no repeat of that length is missed, with one suffix for about every `min_length / 3` bytes. Suffixes
are sorted and sharded by their prefix key (`head`), which covers the first `min_length / 3` bytes.
The key stores the leading bytes and a checksum, so arrays can be merged without the source texts.

Each batch of documents gets a suffix array, which is merge-scanned against every existing level.
Levels with the same number of batches are then merged, like carries in a binary counter (Bentley
and Saxe, 1980). After n batches there are at most log2(n) + 1 levels, and each suffix has been
written at most that many times.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from chargehouse.llm.batches import (
    flatten_bytes,
    to_list_array,
    iter_slices,
    to_struct_array,
)
from chargehouse.llm.counting import document_key
from chargehouse.llm.hashing import MULTIPLIERS, mask_complete_windows
from chargehouse.llm.shuffles import releasing_shuffles
from chargehouse.operators.frames import union_all
from chargehouse.storage import files

DEFAULT_MIN_LENGTH = 400
MIN_SUPPORTED_LENGTH = 32

_LITERAL_PREFIX_BYTES = 20

# A suffix starts at `offset` and represents all windows between `offset - before` and
# `offset + after`. That byte range is its context, and the `context` field stores its hash.
_SUFFIX_DTYPE = np.dtype(
    [
        ("head", f"S{_LITERAL_PREFIX_BYTES + 4}"),
        ("key", "<i8"),
        ("offset", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
        ("context", "<i8"),
        ("state", "u1"),
    ]
)
# Suffix states: unique prefix key so far; placeholder for reported matches; match to be reported.
_ALONE, _STAND_IN, _MATCHED = range(3)
_MATCH_TYPE = "struct<head: binary, context: bigint, key: bigint, start: int, end: int>"
_INDEX_SCHEMA = f"shard int, suffixes binary, matches array<{_MATCH_TYPE}>"


class SuffixIndex:
    """A suffix index in `folder`, which all executors must be able to access. Reopening resumes it.

    Each task loads one shard of every level, about a third of the size of the text it indexes.
    A batch is committed only once its output is complete, so a failed `add` can be retried.
    Merged levels are no longer read but are never deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        min_length: int = DEFAULT_MIN_LENGTH,
    ):
        if min_length < MIN_SUPPORTED_LENGTH:
            raise ValueError(
                f"Repeats must be at least {MIN_SUPPORTED_LENGTH} bytes long."
            )
        self.min_length = min_length
        self._spark, self._shards = spark, shards
        layout = f"length-{min_length}-shards-{shards}"
        for existing in map(files.base_name, files.glob(spark, f"{folder}/length-*")):
            if existing != layout:
                raise ValueError(
                    f"The index in {folder} was built as {existing}, not {layout}."
                )
        self._folder = f"{folder}/{layout}"
        markers = files.glob(spark, f"{self._folder}/batch-*/_SUCCESS")
        self._batches = [marker.removesuffix("/_SUCCESS") for marker in markers]

    @property
    def levels(self) -> dict[int, str]:
        """Map each level's batch count to its folder, newest and smallest level first."""
        count = len(self._batches)
        sizes = (1 << bit for bit in range(count.bit_length()) if count >> bit & 1)
        return {size: self._batches[count - count % size - 1] for size in sizes}

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record their matches. Null texts have no suffixes."""
        build_runs = partial(_build_sorted_runs, self.min_length, self._shards)
        texts = docs.select(document_key().alias("key"), col("text").cast("string"))
        arrays_by_size = {0: texts.mapInArrow(build_runs, "shard int, suffixes binary")}
        for size, folder in self.levels.items():
            arrays_by_size[size] = self._read([folder]).select("shard", "suffixes")
        all_levels = union_all(
            df.withColumn("size", lit(size)) for size, df in arrays_by_size.items()
        )

        batch_number = len(self._batches) + 1
        folder = f"{self._folder}/batch-{batch_number:09d}-{uuid.uuid4().hex}"
        insert = partial(_insert_into_shard, batch_number & -batch_number)
        new_level = all_levels.groupBy("shard").applyInArrow(
            lambda shard: insert(shard), _INDEX_SCHEMA
        )
        with releasing_shuffles(self._spark):
            new_level.write.parquet(folder, compression="zstd")
        self._batches.append(folder)

    def matches(self) -> DataFrame:
        """Return one row for each suffix that shares its prefix key (`head`) with another.

        Each row has the document's `key` and the `start`, `end` and hash of the suffix's `context`.
        Every repeated substring of `min_length` bytes lies within one of these contexts.
        """
        return self._read(self._batches).select(inline("matches"))

    def _read(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(*folders)


def hash_contexts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    digests = (
        xxhash.xxh3_64_digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    )
    return np.frombuffer(b"".join(digests), "<i8")


def _build_sorted_runs(
    min_length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of suffixes for each shard.

    Suffixes that already match within the batch are spread across shards by document key and
    context hash, and only one placeholder goes to the shard for their prefix key. This prevents
    a hot key from skewing one shard.
    """
    for batch in filter(len, batches):
        keys, sampled = batch["key"].to_numpy(), []
        for texts in iter_slices(batch["text"]):
            sampled.append(_sample_suffixes(texts, keys[: len(texts)], min_length))
            keys = keys[len(texts) :]
        suffix_array, matched = _build_suffix_array(np.concatenate(sampled))
        prefix_hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, suffix_array["head"].tolist()), np.int64
        )
        match_shards = (matched["key"] ^ matched["context"]) % shards
        shard_ids, suffixes = np.append(
            prefix_hashes % shards, match_shards
        ), np.append(suffix_array, matched)
        order = np.argsort(shard_ids, kind="stable")
        unique_shards, run_starts = np.unique(shard_ids[order], return_index=True)
        runs = [_pack(run) for run in np.split(suffixes[order], run_starts)[1:]]
        yield pa.record_batch(
            {
                "shard": unique_shards.astype(np.int32),
                "suffixes": pa.array(runs, pa.binary()),
            }
        )


def _sample_suffixes(texts: pa.Array, keys: np.ndarray, min_length: int) -> np.ndarray:
    """Return the minimiser suffix of each window, deduplicated across consecutive windows."""
    data, offsets = flatten_bytes(texts)
    window_starts = np.flatnonzero(mask_complete_windows(offsets, min_length)[0])
    if not len(window_starts):
        return np.empty(0, _SUFFIX_DTYPE)
    prefix_length = max(min_length // 3, _LITERAL_PREFIX_BYTES)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    # Rank by a hash of both ends of the prefix. The low 32 bits hold the position, so ties go to
    # the earliest suffix.
    ranks = (
        uint64_view[: 8 - prefix_length] * MULTIPLIERS[0]
        + uint64_view[prefix_length - 8 :] * MULTIPLIERS[1]
    )
    ranks &= 2**64 - 2**32
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    minimisers = _sliding_minimum(ranks, min_length - prefix_length + 1).astype(
        np.uint32
    )[window_starts]

    is_run_start = np.append(True, minimisers[1:] != minimisers[:-1])
    positions = minimisers[is_run_start].astype(np.int64)
    starts = window_starts[is_run_start]
    ends = window_starts[np.roll(is_run_start, -1)] + min_length
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    suffixes = np.zeros(len(positions), _SUFFIX_DTYPE)
    suffixes["head"], suffixes["key"] = (
        _compute_prefix_keys(data, positions, prefix_length),
        keys[doc_indices],
    )
    suffixes["offset"] = positions - offsets[doc_indices]
    suffixes["before"], suffixes["after"] = positions - starts, ends - positions
    suffixes["context"] = hash_contexts(data, starts, ends)
    return suffixes


def _compute_prefix_keys(
    data: np.ndarray, positions: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Build each key from the prefix's leading bytes and its checksum.

    A checksum collision costs an extra check but does not affect correctness.
    """
    leading_bytes = np.lib.stride_tricks.sliding_window_view(
        data, _LITERAL_PREFIX_BYTES
    )[positions]
    checksums = (
        hash_contexts(data, positions, positions + prefix_length)
        .astype("<i4")
        .reshape(-1, 1)
    )
    return (
        np.hstack([leading_bytes, checksums.view(np.uint8)])
        .ravel()
        .view(_SUFFIX_DTYPE["head"])
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted and deduplicated by prefix key, and any new matches among them."""
    suffixes = suffixes[np.argsort(suffixes["head"], kind="stable")]
    is_first = np.ones(len(suffixes), bool)
    is_first[1:] = suffixes["head"][1:] != suffixes["head"][:-1]
    matched = _take_matches(
        suffixes, np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    )
    return suffixes[is_first], matched


def _take_matches(suffix_array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the unreported suffixes at `indices`, marking those entries as placeholders in place."""
    matched = suffix_array[indices[suffix_array["state"][indices] == _ALONE]]
    matched["state"], suffix_array["state"][indices] = _MATCHED, _STAND_IN
    return matched


def _insert_into_shard(new_size: int, shard: pa.Table) -> pa.Table:
    """Scan one shard's new suffixes against all levels, and merge levels smaller than `new_size`."""
    is_new = pc.field("size") == 0
    new_suffixes = _unpack(shard.filter(is_new)["suffixes"])
    is_matched = new_suffixes["state"] == _MATCHED
    suffix_array, matched = _build_suffix_array(new_suffixes[~is_matched])
    matches = [new_suffixes[is_matched], matched]
    smaller_levels = []

    # Look up each prefix key in the newest level that contains it; older levels may have stale state.
    unmatched = np.arange(len(suffix_array))
    levels = shard.filter(~is_new).sort_by("size")
    for size, packed in zip(levels["size"].to_pylist(), levels["suffixes"]):
        level = _unpack([packed])
        indices, found = _merge_scan(level, suffix_array[unmatched])
        matches += [
            _take_matches(suffix_array, unmatched[found]),
            _take_matches(level, indices[found]),
        ]
        unmatched = unmatched[~found]
        if size < new_size:
            smaller_levels.append(level)
    for level in smaller_levels:
        indices, superseded = _merge_scan(suffix_array, level)
        suffix_array = np.insert(suffix_array, indices[~superseded], level[~superseded])

    match_list = _to_match_list(np.concatenate(matches))
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "suffixes": [_pack(suffix_array)],
            "matches": match_list,
        }
    )


def _merge_scan(
    suffix_array: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion index of each of the sorted `queries`, and whether its key was found."""
    prefix_keys = np.ascontiguousarray(suffix_array["head"])
    indices = np.searchsorted(prefix_keys, queries["head"])
    found = indices < len(prefix_keys)
    found[found] = prefix_keys[indices[found]] == queries["head"][found]
    return indices, found


def _to_match_list(matched: np.ndarray) -> pa.Array:
    prefix_keys = pa.array(
        np.ascontiguousarray(matched["head"]), pa.binary(_SUFFIX_DTYPE["head"].itemsize)
    )
    rows = to_struct_array(
        head=prefix_keys.cast(pa.binary()),
        context=matched["context"].copy(),
        key=matched["key"].copy(),
        start=matched["offset"] - matched["before"],
        end=matched["offset"] + matched["after"],
    )
    return to_list_array(rows, np.array([0, len(rows)]))


def _pack(suffixes: np.ndarray) -> bytes:
    """Compress suffixes with zstd, transposing them into byte planes for a better ratio."""
    return zstandard.compress(
        suffixes.view(np.uint8).reshape(-1, _SUFFIX_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack(packed: Iterable[pa.BinaryScalar]) -> np.ndarray:
    planes = [np.empty((_SUFFIX_DTYPE.itemsize, 0), np.uint8)]
    for run in packed:
        raw = np.frombuffer(zstandard.decompress(run.as_py()), np.uint8)
        planes.append(raw.reshape(_SUFFIX_DTYPE.itemsize, -1))
    return np.hstack(planes).T.ravel().view(_SUFFIX_DTYPE)
