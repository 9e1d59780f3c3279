"""Exact Jaccard similarity join on word shingles, returning pairs or near-duplicate groups.

Documents are compared in *tiles*: bounded sets of documents from one size band, in which bitmap
signatures prune most pairs before any intersection is computed (see `tiles`). Three steps assign
documents to tiles. None of them introduces false negatives.

1. Identical texts are deduplicated to one representative document.
2. Similar sets have one of their rarest shingles in common (prefix filtering; Xiao et al., 2008).
   For each such shingle, one of its documents is chosen as the *hub*. Documents with the same hub
   and size band form a *cell*, so any two similar documents share at least one cell.
3. The first pass tiles each document with its closest hub only, which connects almost all of a
   near-duplicate group in linear time. The second pass covers every pair in a cell that is not yet
   connected.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from chargehouse.llm import counting
from chargehouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    to_struct_array,
)
from chargehouse.llm.hashing import rabin_karp, mask_complete_windows
from chargehouse.llm.tiles import find_tile_components, find_tile_pairs
from chargehouse.llm.words import Words, split_words
from chargehouse.operators.components import connected_components
from chargehouse.operators.skew import join_skewed
from chargehouse.storage.scratch import materialize

_CELL_KEYS = ["hub", "band"]
_SHINGLE_SET_SCHEMA = """
    digest binary, doc_id bigint, size bigint, novelty double, shingles binary,
    prefix array<struct<shingle: bigint, largest_partner: bigint>>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity (`percent`) for a match."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )


@dataclass(frozen=True)
class TaskSizes:
    """Approximate per-task size limits. These affect the execution plan, but never the result."""

    block_bytes: int = counting.BLOCK_BYTES
    tile_documents: int = 512
    tile_shingles: int = 2**20


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts, and the mapping from input rows to their representatives."""

    links: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width yields one shingle of all its words. `component_id` is the smallest `doc_id` in the
    document's connected component. Shingles are compared by 64-bit hashes.

    A null text, or one without words, has no shingles and forms a singleton group. Rows with words
    that share a `doc_id` are treated as connected. A row with a null id adds no edges: it gets the
    group of an identical text, or null if there is none. Other columns are ignored.
    """
    members, sets = _build_distinct_sets(docs, similarity, sizes)
    candidates = sets.filter(size("prefix") > 0)
    cells = materialize(_assign_cells(candidates, similarity.percent))
    find_components = partial(_find_tile_components, candidates, similarity.percent)
    first_pass = find_components(_build_first_pass_tiles(cells, sizes))
    second_pass = find_components(
        _build_second_pass_tiles(_with_component_id(cells, first_pass), sizes)
    )

    groups = _with_component_id(
        sets.select("digest", "doc_id", "size"), first_pass, second_pass
    ).drop("doc_id")
    component_id = when(col("size") > 0, col("node")).otherwise(col("doc_id"))
    return members.join(groups, "digest").select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> SimilarPairs:
    """Return the pairs behind `find_near_duplicate_groups`, to audit a group or tune the threshold.

    - `members`: each row's `doc_id` and `representative_id`, the smallest id with identical text.
    - `links`: each pair of similar representatives as `left_id` and the larger `right_id`, with the
      sizes of their shingle intersection (`n_shared`) and union (`n_union`).

    Exact duplicates are never expanded into pairs, but n near duplicates can produce
    n * (n - 1) / 2 pairs. Use `find_near_duplicate_groups` to avoid that cost if groups are enough.

    A null text, or one without words, is its own representative and appears in no pairs. A row with
    a null id appears in no pairs either, and has a representative only if an identical text has an
    id. An id shared by different texts gets the pairs of all of them. Other columns are ignored.
    """
    members, sets = _build_distinct_sets(docs, similarity, sizes)
    candidates = sets.filter(size("prefix") > 0)
    cells = materialize(_assign_cells(candidates, similarity.percent))
    pairs = _group_sets_by_tile(
        _build_second_pass_tiles(_with_component_id(cells), sizes), candidates
    ).applyInArrow(
        lambda tile: find_tile_pairs(similarity.percent, tile),
        "left_id bigint, right_id bigint, n_shared bigint, n_union bigint",
    )
    representatives = sets.select("digest", "size", col("doc_id").alias("first_id"))
    representative_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return SimilarPairs(
        pairs.distinct(),
        members.join(representatives, "digest").select(
            "doc_id", representative_id.alias("representative_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each near-duplicate group.

    Ties are broken by the smallest row hash. Rows with a null id are dropped. See
    `find_near_duplicate_groups` for how groups are formed.
    """
    groups = find_near_duplicate_groups(docs, similarity, sizes)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64(to_json("row")))
    )
    ranked = rows.join(materialize(canonical_ids), "doc_id", "left_semi").withColumn(
        "place", row_number
    )
    return ranked.filter(col("place") == 1).select("row.*")


def _build_distinct_sets(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and text `digest`, and one `_SHINGLE_SET_SCHEMA` row per digest."""
    text = coalesce(col("text").cast("string"), lit(""))
    docs = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    docs = docs.withColumn("digest", substring(unhex(sha2("text", 256)), 1, 16))
    members = materialize(
        docs.select("doc_id", "digest", counting.document_key().alias("key"))
    )
    return members, materialize(
        _build_shingle_sets(docs, members, similarity, sizes.block_bytes)
    )


def _build_shingle_sets(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build a `_SHINGLE_SET_SCHEMA` row per distinct text, storing shingles only for candidates."""
    num_blocks = counting.estimate_num_partitions(
        docs, octet_length("text"), block_bytes
    )
    representatives = members.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        counting.hash_partition_id(F.min("key"), num_blocks).alias("block"),
    )
    block_factory = partial(_ShingleSetBlock, similarity)
    # The counts are only used to order the shingles, so 32-bit keys are sufficient.
    return counting.process_blocks_with_counts(
        counting.assign_blocks(docs, num_blocks),
        block_factory,
        _SHINGLE_SET_SCHEMA,
        num_blocks,
        representatives,
        np.uint32,
    )


class _ShingleSetBlock:
    """The sorted shingle hashes of the representatives in one block."""

    def __init__(
        self, similarity: SimilarityConfig, rows: pa.Table, representatives: pa.Table
    ):
        self._percent = similarity.percent
        self._representatives = representatives
        digests = pc.struct_field(rows["row"], "digest")
        texts = counting.get_block_texts(rows).take(
            pc.index_in(representatives["digest"], digests)
        )
        hashes, offsets = _hash_shingles(
            split_words(texts, lower_case=True), similarity.width
        )
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        doc_indices = offsets_to_row_indices(offsets)
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        self._shingles = hashes[is_distinct]
        self._owners = doc_indices[is_distinct]
        self.fingerprints = np.stack([self._shingles, self._shingles])

    def finish(self, log_counts: np.ndarray) -> pa.Table:
        num_docs = len(self._representatives)
        doc_indices = self._owners
        sizes = np.bincount(doc_indices, minlength=num_docs)
        has_id = self._representatives["doc_id"].is_valid().to_numpy()

        # The overlap of two sets is at most the number remaining from their first common shingle on.
        rarest_first = np.argsort(doc_indices << 8 | log_counts, kind="stable")
        remaining = lengths_to_offsets(sizes)[doc_indices + 1] - np.arange(
            len(doc_indices)
        )
        in_prefix = 100 * remaining >= self._percent * sizes[doc_indices]
        in_prefix &= (log_counts[rarest_first] > 0) & has_id[doc_indices]
        prefix_doc_indices = doc_indices[in_prefix]
        max_combined_size = (
            remaining[in_prefix] * (100 + self._percent) // self._percent
        )
        prefix = to_struct_array(
            shingle=self._shingles[rarest_first[in_prefix]].view(np.int64),
            largest_partner=max_combined_size - sizes[prefix_doc_indices],
        )
        prefix_sizes = np.bincount(prefix_doc_indices, minlength=num_docs)
        is_candidate = prefix_sizes > 0
        return pa.table(
            {
                "digest": self._representatives["digest"],
                "doc_id": self._representatives["doc_id"],
                "size": sizes,
                "novelty": np.bincount(doc_indices, log_counts == 0, num_docs)
                / np.maximum(sizes, 1),
                "shingles": to_binary_array(
                    self._shingles[is_candidate[doc_indices]],
                    lengths_to_offsets(sizes * is_candidate),
                ),
                "prefix": to_list_array(prefix, lengths_to_offsets(prefix_sizes)),
            }
        )


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-text offsets. Short texts are padded to one shingle."""
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    symbols = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0, axis=1)
    is_complete, offsets = mask_complete_windows(
        lengths_to_offsets(lengths + padding), width
    )
    return rabin_karp(symbols, width)[0][is_complete], offsets


def _assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each `doc_id` to (`hub`, `band`) cells. Lower `novelty` means a closer hub.

    Band b holds the set sizes with bit length b. A document is also replicated to any lower band
    that could contain a match.
    """
    prefix_entries = sets.select("doc_id", "size", "novelty", inline("prefix"))
    shingle_stats = prefix_entries.groupBy("shingle").agg(
        F.min(struct("novelty", col("doc_id").alias("hub"))).alias("centre"),
        F.min("size").alias("smallest"),
        count("*").alias("holders"),
    )
    hub_assignments = (
        join_skewed(prefix_entries, shingle_stats.filter(col("holders") > 1), "shingle")
        .filter(col("largest_partner") >= col("smallest"))
        .select("centre.*", "doc_id", "size")
        .distinct()
    )
    min_match_size = ceil(col("size") * percent / 100)
    bands = sequence(length(F.bin(min_match_size)), length(F.bin("size")))
    return hub_assignments.select(
        "novelty", "hub", "doc_id", explode(bands).alias("band")
    )


def _build_first_pass_tiles(cells: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Assign each document to two random tiles of its closest hub, so the overlap connects them."""
    closest_hub = F.min(struct("novelty", "hub"))["hub"]
    rows = cells.groupBy("doc_id", "band").agg(closest_hub.alias("hub"))
    rows = join_skewed(
        rows, rows.groupBy(*_CELL_KEYS).count().filter(col("count") > 1), _CELL_KEYS
    )
    num_partitions = _num_partitions(col("count"), sizes)
    tile_ids = array_distinct(
        array(
            _random_partition_id(num_partitions, seed=0),
            _random_partition_id(num_partitions, seed=1),
        )
    )
    return _with_component_id(rows).withColumn("tile", explode(tile_ids))


def _build_second_pass_tiles(cells: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Build tiles covering every pair in a cell, except pairs within its largest component (`node`).

    Documents outside that component (the minority) fill the first partitions, and its members (the
    majority) fill the rest. A tile is a pair of partitions, at least one of them from the minority.
    """
    component_sizes = cells.groupBy(*_CELL_KEYS, "node").count()
    cell_stats = component_sizes.groupBy(*_CELL_KEYS).agg(
        F.max(struct("count", "node")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    rows = join_skewed(cells, cell_stats.filter(col("strays") > 0), _CELL_KEYS)

    is_minority = col("node") != col("largest.node")
    minority_partitions = _num_partitions(col("strays"), sizes)
    majority_partitions = _num_partitions(col("largest.count"), sizes)
    num_partitions = minority_partitions + majority_partitions
    partition_id = when(
        is_minority, _random_partition_id(minority_partitions)
    ).otherwise(minority_partitions + _random_partition_id(majority_partitions))
    partner_ids = sequence(
        lit(0), when(is_minority, num_partitions).otherwise(minority_partitions) - 1
    )
    paired = rows.withColumn(
        "partner", explode(array_remove(partner_ids, partition_id))
    )
    return paired.withColumn(
        "tile",
        least(partition_id, "partner") * num_partitions
        + greatest(partition_id, "partner"),
    )


def _num_partitions(num_docs: Column, sizes: TaskSizes) -> Column:
    max_docs = greatest(floor(sizes.tile_shingles / F.pow(2, "band")), lit(1))
    return ceil(num_docs / least(max_docs, lit(sizes.tile_documents)))


def _random_partition_id(num_partitions: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), num_partitions)


def _group_sets_by_tile(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    joined = tiles.join(sets, "doc_id").select(*_CELL_KEYS, "tile", "node", "shingles")
    return joined.groupBy(*_CELL_KEYS, "tile")


def _find_tile_components(sets: DataFrame, percent: int, tiles: DataFrame) -> DataFrame:
    """Compare sets within tiles and map each connected `node` to its component's `smallest` id."""
    tile_roots = materialize(
        _group_sets_by_tile(tiles, sets).applyInArrow(
            lambda tile: find_tile_components(percent, tile), "node bigint, root bigint"
        )
    )
    # Only roots that share a node need to be merged by the global connected components step.
    min_roots = materialize(tile_roots.groupBy("node").agg(F.min("root").alias("home")))
    root_edges = tile_roots.join(min_roots, "node").select(
        col("home").alias("a"), col("root").alias("b")
    )
    root_components = materialize(
        connected_components(root_edges).toDF("home", "component")
    )
    component_labels = root_components.groupBy("component").agg(
        F.min("home").alias("name")
    )
    labelled = min_roots.join(
        join_skewed(root_components, component_labels, "component"), "home", "left"
    )
    return materialize(
        labelled.select("node", coalesce("name", "home").alias("smallest"))
    )


def _with_component_id(rows: DataFrame, *passes: DataFrame) -> DataFrame:
    """Add `node`, the smallest id that `doc_id` is connected to after the given passes."""
    rows = rows.withColumn("node", col("doc_id"))
    for components in passes:
        rows = rows.join(components, "node", "left")
        rows = rows.withColumn("node", coalesce("smallest", "node")).drop("smallest")
    return rows
