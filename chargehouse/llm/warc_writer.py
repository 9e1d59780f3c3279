"""Write web pages as WARC 1.1 archives, with revisit records and segmentation."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha1,
    struct,
    unhex,
    when,
)

from chargehouse.storage.scratch import materialize

# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20<>\x7f]")
_PAGES_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLimits:
    """Maximum bytes per HTTP chunk, bytes per record block and records per file."""

    chunk_bytes: int = 4096
    segment_bytes: int = 32 * 1024
    file_records: int = 2048


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLimits = ArchiveLimits(),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row (`page_id`, `url`, `html`) to `folder`, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the largest `page_id` is written as the `response` and the
    others as `revisit` records. A long response is split into `continuation` records, which may
    extend into the next file.

    Null ids sort lowest. Rows that tie for the largest id are all written as responses, and
    duplicate rows are preserved. The header for a null id or URL is omitted, and other columns are
    ignored. Records are timestamped with `captured_at`, which defaults to the current time.

    The output is gzipped and uses Spark's part-file names. Spark commits the files, so any file
    system it supports can be used, and a lost executor leaves no partial file behind.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    ).withColumn("sha1", unhex(sha1("payload")))
    originals = materialize(
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_revisit = col("copies").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    pages_with_original = pages.join(originals, "sha1", "left").select(
        *pages.columns, when(is_revisit, col("original")).alias("original")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages_with_original.mapInArrow(
        partial(_format_pages, layout, date), "record binary"
    )
    # The text writer passes arbitrary bytes through, and its line separator terminates each record.
    (
        records.select(col("record").cast("string"))
        .write.option("maxRecordsPerFile", layout.file_records)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(folder, compression="gzip", lineSep="\r\n\r\n")
    )


def _format_pages(
    layout: ArchiveLimits, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH).to_pylist()
            records = [
                record
                for page in pages
                for record in _format_page_records(page, layout, date)
            ]
            yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _format_page_records(
    page: Mapping, layout: ArchiveLimits, date: str
) -> Iterator[bytes]:
    record_id = _make_record_id(page["page_id"], page["url"], page["sha1"])
    common_headers = {"WARC-Date": date, "WARC-Target-URI": _escape_uri(page["url"])}
    page_headers = {
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["sha1"]
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        }
        yield _format_record(
            "revisit", page_headers | revisit_headers, _HTTP_RESPONSE_HEADER
        )
        return

    block = _HTTP_RESPONSE_HEADER + _encode_chunked(page["payload"], layout.chunk_bytes)
    segments = _split_bytes(block, layout.segment_bytes)
    segment_headers = {"WARC-Segment-Number": 1 if len(segments) > 1 else None}
    yield _format_record("response", page_headers | segment_headers, segments[0])
    for segment_number, segment in enumerate(segments[1:], 2):
        headers = {
            "WARC-Record-ID": _make_record_id(record_id, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield _format_record("continuation", headers, segment)


def _format_record(
    record_type: str, headers: Mapping[str, object], block: bytes
) -> bytes:
    fields = {"WARC-Type": record_type, **headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block


def _make_record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from the content, so retried tasks produce the same ids."""
    digest = hashlib.sha1(repr(key_parts).encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _escape_uri(url: str | None) -> str | None:
    return url and _INVALID_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _encode_chunked(payload: bytes, size: int) -> bytes:
    chunks = [*_split_bytes(payload, size), b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
