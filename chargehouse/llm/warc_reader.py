"""Read WARC archives, reassembling segmented records and stripping HTTP framing."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargehouse.operators.skew import join_skewed

_HEADER_DDL = """header struct<
    file: string, offset: bigint, record_id: string, record_type: string, url: string,
    page_id: bigint, refers_to_id: string, declared_digest: string, content_type: string
>"""
_PARSED_SCHEMA = f"{_HEADER_DDL}, origin string, number bigint, total bigint, block binary, problem string"
_DECODED_SCHEMA = f"{_HEADER_DDL}, n_segments int, payload binary, payload_digest string, problem string"

_HEADER_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_NUMBER = re.compile(r"-?[0-9]{1,19}")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING = re.compile(
    rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_RECORDS_PER_BATCH = 256
_READ_BYTES = 2**24


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped archives into one row per record, merging continuations.

    Columns are `file` and `offset` (after decompression), `record_id`, `record_type`, `url`,
    `page_id`, `refers_to_id`, `declared_digest`, `content_type`, `n_segments`, `payload`,
    `payload_digest` (base32 SHA-1) and `problem`. A revisit has no payload of its own.

    Nothing is dropped silently. A record has a `problem` and no payload if its segments are missing
    or conflicting, if its total length or declared SHA-1 is wrong, or if its HTTP framing is
    malformed. If parsing fails partway through a file, one such row covers the remainder.
    Duplicate continuations are deduplicated, while duplicate records each produce a row.

    Only segments are shuffled. A task holds one compressed file or one record in memory at a time.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    parsed_schema = StructType.fromDDL(_PARSED_SCHEMA)
    decoded_schema = StructType.fromDDL(_DECODED_SCHEMA)

    def parse_records(segmented: bool) -> DataFrame:
        return archives.mapInArrow(
            partial(_parse_archives, to_arrow_schema(parsed_schema), segmented),
            parsed_schema,
        )

    unsegmented = parse_records(False).select(
        "header", lit(1).alias("n_segments"), "block", "problem"
    )
    blocks = unsegmented.unionByName(_reassemble_segments(parse_records(True)))
    decoded = blocks.mapInArrow(
        partial(_decode_records, to_arrow_schema(decoded_schema)), decoded_schema
    )
    return decoded.select("header.*", *decoded_schema.names[1:])


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct with `columns` of the response a revisit refers to, else null."""
    responses = records.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals = responses.select(
        col("record_id").alias("refers_to_id"), struct(*columns).alias("original")
    )
    has_reference = col("refers_to_id").isNotNull()
    resolved = join_skewed(
        records.where(has_reference), originals, "refers_to_id", "left"
    )
    return records.where(~has_reference).unionByName(resolved, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin, concatenate them in order and validate that they are complete."""
    segment = struct("number", col("block").cast("string").alias("block"))
    grouped = segments.groupBy("origin").agg(
        collect_list(when(col("number") == 1, col("header"))).alias("headers"),
        F.min("header").alias("any_header"),
        sort_array(collect_set(segment)).alias("ordered"),
        F.max("total").alias("total"),
    )
    segment_numbers = col("ordered.number")
    n_segments = size("ordered")
    reassembled = grouped.withColumn(
        "block", array_join("ordered.block", "").cast("binary")
    )
    is_complete = (
        segment_numbers == sequence(lit(1).cast("bigint"), n_segments)
    ) & col("total").isNotNull()
    problem = (
        when(size(array_distinct(segment_numbers)) < n_segments, "conflicting segments")
        .when(~is_complete, "missing segment")
        .when(F.length("block") != col("total"), "wrong total length")
    )
    headers = when(size("headers") > 0, col("headers")).otherwise(array("any_header"))
    return reassembled.select(
        explode(headers).alias("header"),
        n_segments.alias("n_segments"),
        "block",
        problem.alias("problem"),
    )


def _parse_archives(
    schema: pa.Schema, segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records = _iter_file_records(path, content.as_py())
            yield from _to_record_batches(
                (row for row in records if ("origin" in row) == segmented), schema
            )


def _iter_file_records(path: str, content: bytes) -> Iterator[dict]:
    stream, offset = io.BytesIO(content), 0
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(stream, line, {"file": path, "offset": offset})
            offset = stream.tell()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {
            "header": {"file": path, "offset": offset},
            "problem": "unreadable rest of file",
        }


def _read_record(stream: BinaryIO, version_line: bytes, location: dict) -> dict:
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    fields = {
        name.lower(): _LINE_CONTINUATION.sub(" ", value).strip(" \t\r")
        for name, value in _HEADER_FIELD.findall(
            b"".join(lines).decode(errors="replace")
        )
    }
    length = _parse_int64(fields.get("content-length"))
    if not version_line.startswith(b"WARC/") or length is None or length < 0:
        raise ValueError("not a record")
    header = {
        **location,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "refers_to_id": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "content_type": fields.get("content-type"),
    }
    record = {"header": header, "block": _read_exactly(stream, length)}
    segment_number = _parse_int64(fields.get("warc-segment-number"))
    if segment_number is not None:
        origin = (
            fields.get("warc-segment-origin-id")
            or header["record_id"]
            or repr(location)
        )
        total_length = _parse_int64(fields.get("warc-segment-total-length"))
        record |= {"origin": origin, "number": segment_number, "total": total_length}
    return record


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), _READ_BYTES))):
            raise EOFError
        block += chunk
    return bytes(block)


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if _NUMBER.fullmatch(text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def _decode_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            records = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
            yield from _to_record_batches(
                (record | _extract_payload(record) for record in records), schema
            )


def _extract_payload(record: dict) -> dict:
    """Return the payload and its digest, or a `problem` if extraction or validation fails."""
    header = record["header"]
    payload = record["block"]
    if record["problem"] or header["record_type"] == "revisit":
        return {}
    if (header["content_type"] or "").startswith("application/http"):
        payload = _extract_http_body(payload)
    if payload is None:
        return {"problem": "broken HTTP framing"}
    sha1 = hashlib.sha1(payload)
    digest = base64.b32encode(sha1.digest()).decode()
    algorithm, _, declared_digest = (
        (header["declared_digest"] or "").upper().partition(":")
    )
    if algorithm == "SHA1" and declared_digest not in (
        digest,
        sha1.hexdigest().upper(),
    ):
        return {"problem": "wrong payload digest"}
    return {"payload": payload, "payload_digest": digest}


def _extract_http_body(message: bytes) -> bytes | None:
    """Return the body without chunked framing, extensions or trailers, or None if malformed."""
    if not (header_end := _HTTP_HEADER_END.search(message)):
        return None
    chunks, position = [], header_end.end()
    if not _CHUNKED_ENCODING.search(message, 0, position):
        return message[position:]
    while size_match := _CHUNK_SIZE.match(message, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[size_match.end() : end])
        position = end + 2
    return None


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
