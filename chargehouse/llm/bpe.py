"""BPE encoding and decoding, with cached tokens for passages shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any position. Spark counts the chunks, and duplicates are encoded only once. Chunk
tokens are then concatenated, re-encoding each boundary until it is consistent with both sides.
"""

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, inline_outer, struct

from chargehouse.llm.batches import (
    BatchResults,
    flatten_bytes,
    map_column_batches,
    map_text_batches,
)
from chargehouse.llm.counting import document_key
from chargehouse.llm.sharing import broadcast_with_code
from chargehouse.llm.vocabulary import TOKEN_ID_DTYPE, WORD_START, Vocabulary

SHARED_TEXT_BYTES = 16 * 2**20

_GEAR_TABLE = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
# Average chunk length, in words for splits at spaces and in bytes for splits between characters.
_CHUNK_WORDS, _CHUNK_BYTES = 128, 8192
_MIN_CHUNK_BYTES = 128
_INITIAL_MARGIN_BYTES = 8


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    shared_text_bytes: int = SHARED_TEXT_BYTES,
) -> DataFrame:
    """Encode each text exactly as the `tokenizers` library does without special tokens.

    Adds `n_tokens` and `token_ids` (packed little-endian unsigned 32-bit integers). If `decode` is
    set, also adds `decoded_text` as `decode_tokens` would. The tokenizer file only needs to be
    readable from the driver, and its truncation and padding settings are ignored.

    Texts are not shuffled. Tokens for the most frequent duplicate chunks, up to `shared_text_bytes`
    of text, are broadcast; other chunks are encoded where they occur, with identical results.
    Null texts produce no tokens. Duplicate rows and null or duplicate IDs are supported.
    """
    vocabulary = _broadcast_vocabulary(docs, tokenizer_file)
    chunk_cache = _encode_shared_chunks(docs, vocabulary, shared_text_bytes)
    shared = broadcast_with_code(docs.sparkSession, chunk_cache)
    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded_text string" if decode else ""
    )
    return map_text_batches(
        docs,
        schema,
        lambda: partial(
            _encode_batch, _get_worker_vocabulary(vocabulary), shared.value, decode
        ),
    )


def decode_tokens(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded_text` column. Null decodes to an empty string."""
    vocabulary = _broadcast_vocabulary(df, tokenizer_file)

    def decode(token_ids: pa.Array) -> BatchResults:
        return {"decoded_text": _get_worker_vocabulary(vocabulary).decode(token_ids)}

    return map_column_batches(
        df, col("token_ids"), "decoded_text string", lambda: decode
    )


def find_chunk_boundaries(texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each text's bytes and boundaries: the chunk start offsets, then the text length."""
    data, offsets = flatten_bytes(texts)
    # Gear hash: each step shifts the hash left and adds the table entry for the next byte.
    hashes = _GEAR_TABLE.take(data)
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    positions = np.flatnonzero(hashes < 2**32 // _CHUNK_WORDS)
    is_char_split = (hashes[positions] < 2**32 // _CHUNK_BYTES) & (
        data[positions] & 0xC0 != 0x80
    )
    positions = positions[is_char_split | (data[positions] == ord(" "))]

    candidates_by_text = np.split(positions, np.searchsorted(positions, offsets[1:-1]))
    for (start, end), candidates in zip(pairwise(offsets.tolist()), candidates_by_text):
        boundaries = [0]
        for boundary in (candidates - start).tolist():
            if boundary - boundaries[-1] >= _MIN_CHUNK_BYTES:
                boundaries.append(boundary)
        yield data[start:end].tobytes(), [*boundaries, end - start]


def merge_chunk_tokens(
    encode: Callable[[bytes], bytes],
    text: bytes,
    boundaries: Sequence[int],
    chunk_ids: Sequence[bytes],
) -> bytes:
    """Merge per-chunk token IDs into the token IDs of the full text.

    A word-aligned window around each chunk boundary is re-encoded. Its tokens replace those of its
    two halves if the halves match the chunks' own tokens and its first and last tokens are
    unchanged, which shows that the boundary has no effect outside the window. Otherwise the window
    is doubled, up to the full text if necessary.
    """
    id_size = TOKEN_ID_DTYPE.itemsize
    ids, next_chunk = bytearray(chunk_ids[0]), 1
    while next_chunk < len(chunk_ids):
        boundary = boundaries[next_chunk]
        margin = _INITIAL_MARGIN_BYTES
        converged = False
        while not converged:
            left, right = _find_boundary_window(text, boundary, margin, len(text))
            last_chunk = bisect_left(boundaries, right) - 1
            halves = text[left:boundary], text[boundaries[last_chunk] : right]
            window_ids, left_ids, right_ids = map(encode, [text[left:right], *halves])
            left_matches = (
                ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
            )
            right_matches = (
                chunk_ids[last_chunk].startswith(right_ids)
                and window_ids[-id_size:] == right_ids[-id_size:]
            )
            converged = (left_matches or left == 0) and (
                right_matches or right == len(text)
            )
            margin *= 2
        ids[len(ids) - len(left_ids) :] = (
            window_ids + chunk_ids[last_chunk][len(right_ids) :]
        )
        next_chunk = last_chunk + 1
    return bytes(ids)


def _find_boundary_window(
    text: bytes, boundary: int, margin: int, max_distance: int
) -> tuple[int, int]:
    """Return the nearest word start on each side at least `margin` bytes from `boundary`.

    Falls back to `max_distance` bytes from the boundary, clamped to the ends of the text.
    """
    lower = max(boundary - max_distance, 0)
    upper = min(boundary + max_distance, len(text))
    left = text.rfind(b" ", lower, max(boundary - margin, 0))
    while left > lower and not WORD_START.match(text, left):
        left = text.rfind(b" ", lower, left)
    right_match = WORD_START.search(text, boundary + margin, upper)
    return max(left, lower), right_match.start() if right_match else upper


def _encode_batch(
    vocabulary: Vocabulary, shared: Mapping[bytes, bytes], decode: bool, texts: pa.Array
) -> BatchResults:
    chunked_texts = [
        (text, boundaries, _split_chunks(text, boundaries))
        for text, boundaries in find_chunk_boundaries(texts)
    ]
    cache = {
        chunk: shared.get(_hash_chunk(chunk))
        for _, _, chunks in chunked_texts
        for chunk in chunks
    }
    # Encode each boundary's initial window along with the chunks, as it nearly always converges.
    to_encode = {chunk for chunk, ids in cache.items() if ids is None}
    for text, boundaries, _ in chunked_texts:
        for boundary in boundaries[1:-1]:
            left, right = _find_boundary_window(
                text, boundary, _INITIAL_MARGIN_BYTES, _MIN_CHUNK_BYTES
            )
            to_encode.update(
                [text[left:right], text[left:boundary], text[boundary:right]]
            )
    cache.update(zip(to_encode, vocabulary.encode(list(to_encode))))

    def encode(segment: bytes) -> bytes:
        return (
            cache[segment]
            if segment in cache
            else vocabulary.encode_directly([segment])[0]
        )

    encoded = [
        merge_chunk_tokens(encode, text, boundaries, list(map(encode, chunks)))
        for text, boundaries, chunks in chunked_texts
    ]
    token_ids = pa.array(encoded, pa.binary())
    return {
        "n_tokens": [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded],
        "token_ids": token_ids,
        "decoded_text": vocabulary.decode(token_ids) if decode else None,
    }


def _split_chunks(text: bytes, boundaries: Sequence[int]) -> list[bytes]:
    return [text[start:end] for start, end in pairwise(boundaries)]


def _hash_chunk(chunk: bytes) -> bytes:
    return xxhash.xxh3_128_digest(chunk)


def _encode_shared_chunks(
    docs: DataFrame, vocabulary: Broadcast, byte_budget: int
) -> dict[bytes, bytes]:
    """Map digest to token IDs for the most frequent duplicate chunks that fit in `byte_budget`."""
    texts = docs.select(document_key().alias("key"), col("text").cast("string"))
    schema = "chunks array<struct<digest: binary, start: int, size: int>>"
    # With plain `inline`, Spark evaluates the UDF twice, first to filter out empty arrays. Each
    # task then needs a second Python worker, which stays in executor memory for all later jobs.
    ranked_df = (
        map_text_batches(texts, schema, lambda: _list_chunks)
        .select("key", inline_outer("chunks"))
        .filter(col("size").between(_MIN_CHUNK_BYTES, byte_budget))
        .groupBy("digest", "size")
        .agg(count("*").alias("copies"), F.min(struct("key", "start")).alias("place"))
        .filter(col("copies") > 1)
        .orderBy(desc("copies"), desc("size"))
    )
    locations = []
    for location in ranked_df.select("place.*", "size").take(
        byte_budget // _MIN_CHUNK_BYTES
    ):
        if location.size <= byte_budget:
            locations.append(location.asDict())
            byte_budget -= location.size
    if not locations:
        return {}

    def encode(batch: pa.Array) -> BatchResults:
        chunks = batch.to_pylist()
        return {
            "digest": list(map(_hash_chunk, chunks)),
            "ids": _get_worker_vocabulary(vocabulary).encode(chunks),
        }

    locations_df = docs.sparkSession.createDataFrame(pa.Table.from_pylist(locations))
    chunk = col("text").cast("binary").substr(col("start") + 1, col("size"))
    grouped = texts.join(broadcast(locations_df), "key").groupBy(*locations_df.columns)
    chunks_df = grouped.agg(F.max(chunk).alias("chunk"))
    encoded_df = map_column_batches(
        chunks_df, col("chunk"), "digest binary, ids binary", lambda: encode
    )
    return dict(encoded_df.select("digest", "ids").collect())


def _list_chunks(texts: pa.Array) -> BatchResults:
    return {
        "chunks": [
            [
                (_hash_chunk(text[start:end]), start, end - start)
                for start, end in pairwise(boundaries)
            ]
            for text, boundaries in find_chunk_boundaries(texts)
        ]
    }


def _broadcast_vocabulary(df: DataFrame, tokenizer_file: str) -> Broadcast:
    return broadcast_with_code(df.sparkSession, Vocabulary(tokenizer_file))


def _get_worker_vocabulary(vocabulary: Broadcast) -> Vocabulary:
    """Return the worker's vocabulary, with parallelism off by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return vocabulary.value
