import gzip

from chargehouse.llm.warc_reader import read_archives, resolve_revisits
from chargehouse.llm.warc_writer import ArchiveLimits, write_archives
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

# All pages and archives here are synthetic, and some are deliberately corrupted.
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=1\r\nhello\r\nA\r\n, archives\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return df.withColumns({name: df["url"] for name in ("payload", "sha1", "original")})


def make_warc_record(block: bytes, **fields) -> bytes:
    header_lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    header = (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Type:\r\n application/http\r\n"
    )
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def segments(
    name: str, message: bytes = CHUNKED_RESPONSE, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    continuation_fields = {
        "Type": "continuation",
        "Segment_Origin_ID": name,
        "Record_ID": f"{name}+",
    }
    return [
        make_warc_record(
            message[:20], Type="response", Record_ID=name, Segment_Number=1
        ),
        make_warc_record(message[20:58], Segment_Number=2, **continuation_fields),
        make_warc_record(
            message[58:],
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "é🙂" * 400,
        generate_text(1, 100_000),
    ]
    rows = [
        (n, f"https://example.org/é {n}\r\nX: y", html) for n, html in enumerate(htmls)
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        make_pages_df(spark, rows),
        str(archive_dir),
        ArchiveLimits(77, 501, file_records=100),
    )
    records_df = read_archives(spark, str(archive_dir))
    assert_rows_equal(
        records_df.select("page_id", "url", "payload", "problem"),
        [
            (n, f"https://example.org/é%20{n}%0D%0AX:%20y", h.encode(), None)
            for n, _, h in rows
        ],
    )
    files = list(archive_dir.glob("part-*"))
    assert len(files) > 10
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    long_html = generate_text(1, 300)
    rows = [
        (1, "a", long_html),
        (7, "b", long_html),
        (7, "b", long_html),
        (None, None, long_html),
        (4, "c", "own"),
    ]
    rows += [(2, "d", None), (3, "e", "")]
    empty_payload_cases = {0: ("revisit", 3, b""), 1: ("response", None, None)}
    for min_revisit_bytes, expected_empty in empty_payload_cases.items():
        archive_dir = str(tmp_path / str(min_revisit_bytes))
        write_archives(
            make_pages_df(spark, rows),
            archive_dir,
            ArchiveLimits(segment_bytes=500),
            min_revisit_bytes,
        )
        resolved_df = resolve_revisits(
            read_archives(spark, archive_dir), ["page_id", "payload"]
        )
        expected = [
            (page_id, "revisit", 7, long_html.encode()) for page_id in (1, None)
        ]
        expected += [(page_id, "response", None, None) for page_id in (7, 7, 4, 3)]
        assert_rows_equal(
            resolved_df.select("page_id", "record_type", "original.*"),
            [*expected, (2, *expected_empty)],
        )


def test_reports_corrupt_records_without_affecting_valid_ones(spark, tmp_path):
    valid, missing_middle, missing_first, conflicting = map(
        segments, ("good", "gap", "headless", "split")
    )
    plain_response = b"HTTP/1.1 200 OK\r\n\r\nplain"
    first_file_records = [
        *(
            valid[2],
            valid[1],
            missing_middle[0],
            missing_middle[2],
            *missing_first[1:],
            *conflicting,
        ),
        segments("split", CHUNKED_RESPONSE.upper())[1],
        *segments("unfinished")[:2],
        *segments("length", total=5),
        make_warc_record(
            HTTP_HEADERS + b"9\r\nshort\r\n0\r\n\r\n",
            Type="response",
            Record_ID="framing",
        ),
        make_warc_record(
            plain_response,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        make_warc_record(plain_response, Type="response", Record_ID="plain"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_file_records))
    )
    (tmp_path / "b.warc").write_bytes(
        valid[1] + valid[0] + make_warc_record(plain_response, Record_ID="cut")[:-10]
    )
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("good", b"hello, archives", None),
            ("plain", b"plain", None),
            ("gap", None, "missing segment"),
            ("headless+", None, "missing segment"),
            ("unfinished", None, "missing segment"),
            ("split", None, "conflicting segments"),
            ("length", None, "wrong total length"),
            ("framing", None, "broken HTTP framing"),
            ("digest", None, "wrong payload digest"),
            *[(None, None, "unreadable rest of file")] * 2,
        ],
    )
