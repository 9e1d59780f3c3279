"""Detection of benchmark questions and answers in training documents."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
)

from chargehouse.llm.batches import (
    BatchResults,
    to_list_array,
    to_struct_array,
    map_text_batches,
)
from chargehouse.llm.phrases import PhraseFinder, tokenize_phrase
from chargehouse.llm.sharing import broadcast_with_code
from chargehouse.llm.spans import Spans
from chargehouse.operators.frames import union_all
from chargehouse.storage.scratch import materialize

WINDOW_WORDS = 10
# An automaton uses about 400 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 2**20

_HITS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_RESULT_SCHEMA = f"n_words bigint, hits {_HITS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find every `window`-word n-gram of a benchmark item (`item_id`, `text`) in the documents.

    Shorter items must match in full. Case and punctuation are ignored (see `phrases`). Adds:

    - `n_words`, `n_hit`: the total word count, and the number of words covered by a match.
    - `hits`: the maximal spans of matched words, with character offsets into the original text.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `contaminated`: whether any word matched.

    One automaton is broadcast, and texts are scanned once without a shuffle. A benchmark larger
    than `automaton_text_bytes` is split into chunks, with one scan per chunk and the same result.

    Null texts have no words. Rows that share an `item_id`, such as a question and its answer, are
    one item. An item with a null id still matches but is omitted from `item_ids`, and an item
    without words matches nothing. Documents are processed independently, so duplicate rows and
    null ids need no special handling.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    chunks = _split_benchmark(items.dropna(subset="text"), automaton_text_bytes)
    scanned = _scan_documents(docs, _ContaminationScanner(next(chunks), window))
    if additional_hits := [
        _find_hits_by_digest(docs, _ContaminationScanner(chunk, window))
        for chunk in chunks
    ]:
        scanned = _merge_additional_hits(scanned, union_all(additional_hits))
    n_hit = aggregate(
        "hits",
        lit(0).cast("bigint"),
        lambda acc, hit: acc + hit["end_word"] - hit["first_word"],
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": size("hits") > 0})


class _ContaminationScanner:
    def __init__(self, items: Iterable[Row], window: int):
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            if words := tokenize_phrase(text):
                for start in range(max(len(words) - window, 0) + 1):
                    item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
        self._finder = PhraseFinder(item_ids_by_ngram)
        self._items_of = [tuple(ids - {None}) for ids in item_ids_by_ngram.values()]

    def __call__(self, texts: pa.Array) -> BatchResults:
        matches = self._finder.find(texts)
        offsets = matches.words.bounds
        spans = Spans.merged(matches.starts, matches.ends, offsets)
        start, end = matches.character_spans(spans.starts, spans.ends)
        doc_starts = offsets[spans.owners]
        hits = to_struct_array(
            first_word=spans.starts - doc_starts,
            end_word=spans.ends - doc_starts,
            start=start,
            end=end,
        )
        ngram_ids_per_doc = np.split(
            matches.phrases, np.searchsorted(matches.ends, offsets[1:-1], "right")
        )
        item_ids = [
            sorted(
                {
                    item_id
                    for ngram_id in set(ngram_ids.tolist())
                    for item_id in self._items_of[ngram_id]
                }
            )
            for ngram_ids in ngram_ids_per_doc
        ]
        return {
            "n_words": np.diff(offsets),
            "hits": to_list_array(hits, spans.bounds),
            "item_ids": item_ids,
        }


def _split_benchmark(items: DataFrame, max_chunk_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more chunks of up to `max_chunk_bytes`. An oversized item gets its own chunk."""
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    chunk, chunk_bytes = [], 0
    for item in items.repartition(total_bytes // max_chunk_bytes + 1).toLocalIterator():
        item_bytes = len(item.text.encode())
        if chunk and chunk_bytes + item_bytes > max_chunk_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    yield chunk


def _scan_documents(docs: DataFrame, scanner: _ContaminationScanner) -> DataFrame:
    broadcast_scanner = broadcast_with_code(docs.sparkSession, scanner)
    return map_text_batches(docs, _RESULT_SCHEMA, lambda: broadcast_scanner.value)


def _find_hits_by_digest(docs: DataFrame, scanner: _ContaminationScanner) -> DataFrame:
    scanned = _scan_documents(docs.select("text"), scanner).select(
        _text_digest(), "hits", "item_ids"
    )
    return materialize(scanned).filter(size("hits") > 0).distinct()


def _merge_additional_hits(scanned: DataFrame, additional_hits: DataFrame) -> DataFrame:
    """Merge in hits from the other benchmark chunks, each of which has at most one row per text."""
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("hits", "item_ids")
    )
    hits_by_digest = materialize(additional_hits.groupBy("digest").agg(*agg_exprs))
    joined = scanned.select(_text_digest(), struct("*").alias("row")).join(
        hits_by_digest, "digest", "left"
    )
    row = col("row")
    item_ids = sort_array(array_union(row["item_ids"], "item_ids"))
    hits = _merge_hit_spans(concat(row["hits"], "hits"))
    updated_row = row.withField("hits", hits).withField("item_ids", item_ids)
    result_row = when(col("hits").isNull(), row).otherwise(updated_row)
    return joined.select(result_row.alias("row")).select("row.*")


def _text_digest() -> Column:
    return unhex(sha2(col("text").cast("string"), 256)).alias("digest")


def _merge_hit_spans(hits: Column) -> Column:
    def merge_hit(spans: Column, hit: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        merged_span = last_span
        for field in ("end_word", "end"):
            merged_span = merged_span.withField(
                field, greatest(last_span[field], hit[field])
            )
        extended_spans = array_append(F.slice(spans, 1, size(spans) - 1), merged_span)
        is_contiguous = hit["first_word"] <= last_span["end_word"]
        return when(is_contiguous, extended_spans).otherwise(array_append(spans, hit))

    return aggregate(sort_array(hits), array().cast(_HITS_TYPE), merge_hit)
