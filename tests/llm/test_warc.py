"""Check that pages round-trip through WARC archives byte for byte and that corruption is reported per record."""

import base64
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries
from reelrank.llm.warc_format import (
    FramingError,
    format_chunked_response,
    format_record,
    parse_records,
    extract_response_payload,
    salvage_records,
)
from reelrank.llm.warc_reader import read_archives, resolve_revisits
from reelrank.llm.warc_writer import write_archive_files, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rng,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def salvaged_blocks(parts, zipped):
    return [record and record[1] for record in salvage_records(b"".join(parts), zipped)]


def test_chunked_decoding_strips_framing_extensions_and_trailers():
    body = b"A;a=b\r\n0\r\n\r\n12345\r\n01\r\n!\r\n0\r\nTrailer: x\r\n\r\n"
    assert extract_response_payload(CHUNKED_HEADERS + body) == b"0\r\n\r\n12345!"
    assert extract_response_payload(b"HTTP/1.0 200 OK\n\n1\r\n!\r\n") == b"1\r\n!\r\n"


# Synthetic malformed HTTP responses.
@pytest.mark.parametrize(
    "message",
    [
        b"HTTP/1.1 200",
        CHUNKED_HEADERS,
        CHUNKED_HEADERS + b"5\r\nabc",
        CHUNKED_HEADERS + b"1\r\na\r\n",
        CHUNKED_HEADERS + b"x\r\n",
    ],
)
def test_malformed_response_raises_framing_error(message):
    with pytest.raises(FramingError):
        extract_response_payload(message)


# Synthetic Content-Length values that are malformed or exceed the block size.
@pytest.mark.parametrize(
    "length",
    ["", "-1", "6", "9" * 14, "9" * 30, pytest.param("9" * 5000, id="5000 digits")],
)
def test_rejects_invalid_content_length_without_preallocating(length):
    stream = io.BufferedReader(
        io.BytesIO(f"WARC/1.1\r\nContent-Length: {length}\r\n\r\nblock".encode())
    )
    with pytest.raises(FramingError):
        next(parse_records(stream))


@pytest.mark.parametrize("member_bytes", [1000, 70_000, 10**7])
def test_reads_gzip_members_not_aligned_with_record_boundaries(member_bytes):
    blocks = [b"", rng().bytes(100_000), b"a" * 3_000_000, b"last"]
    uncompressed = b"".join(format_record({}, block) for block in blocks)
    members = [
        gzip.compress(uncompressed[start : start + member_bytes])
        for start in range(0, len(uncompressed), member_bytes)
    ]
    assert salvaged_blocks([gzip.compress(b""), *members], zipped=True) == blocks
    assert salvaged_blocks([], zipped=True) == []


@pytest.mark.parametrize("zipped", [False, True])
def test_recovers_records_after_corrupt_data(zipped):
    encode = gzip.compress if zipped else bytes
    first, second, third = (
        encode(format_record({}, block)) for block in (b"one", b"two", b"three")
    )
    # Simulated corruption: garbage bytes, a Content-Length that overruns all later records, and a truncated record.
    garbage = b"\x1f\x8b\x08 stray\r\n" * 3
    oversized_record = encode(b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n")
    parts = [
        garbage,
        first,
        oversized_record,
        second,
        garbage,
        oversized_record,
        third,
        first[:20],
    ]
    assert salvaged_blocks(parts, zipped) == [
        None,
        b"one",
        None,
        b"two",
        None,
        b"three",
        None,
    ]


@given(st.integers(0, 200), st.integers(1, 255))
@settings(deadline=None)
def test_corrupt_byte_does_not_affect_other_gzip_members(offset, bit_mask):
    first, second, third = (
        bytearray(gzip.compress(format_record({}, block)))
        for block in (b"one", b"two", b"three")
    )
    second[offset % len(second)] ^= bit_mask
    assert salvaged_blocks([first, second, third], zipped=True) in (
        [b"one", None, b"three"],
        [b"one", b"two", b"three"],
    )


def test_sample_pages_round_trip(spark, medium_dir):
    pages = read_sample_table(medium_dir, "pages").sort_values("page_id")

    assert collect_sorted_rows(queries.archive_round_trip(spark, medium_dir)) == [
        (page_id, len(payload), digest(payload), "response", None, "ok")
        for page_id, payload in zip(pages.page_id, pages.html.str.encode("utf-8"))
    ]


def test_edge_case_pages_revisits_and_duplicate_rows_round_trip(
    spark, tmp_path, tiny_limits
):
    # A synthetic page and URL that attempt WARC record and header injection.
    forged_html = format_record({"WARC-Type": "response"}, CHUNKED_HEADERS).decode() * 3
    url = "http://x.example/é\r\nWARC-Type: request"
    texts = [*EDGE_CASE_TEXTS, forged_html, "é🎬" * 20_000]
    rows = [(page_id, url, text) for page_id, text in enumerate(texts)]
    rows += [(10, url, forged_html), (50, None, forged_html), (None, "", "z")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    assert write_archives(
        pages_df, str(tmp_path / "warc"), segment_bytes=101, chunk_bytes=37
    ) == len(rows)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "warc")))

    original_ids = {1: 0, 50: 10}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            (html or "").encode(),
            "ok",
        )
        for page_id, _, html in rows
    ]
    actual_df = records_df.select(
        "page_id", "record_type", "refers_to", "payload", "status"
    )
    assert collect_sorted_rows(actual_df) == [expected[-1], *sorted(expected[:-1])]
    escaped_url = "http://x.example/%C3%A9%0D%0AWARC-Type:%20request"
    assert collect_sorted_rows(records_df.select("url").distinct()) == [
        ("about:blank",),
        (escaped_url,),
    ]


def test_oversized_page_spans_multiple_archives(spark, tmp_path):
    html = rng().bytes(20_000).hex()
    pages_df = spark.createDataFrame(
        [(1, None, html)], "page_id long, url string, html string"
    )

    write_archives(
        pages_df, str(tmp_path / "warc"), segment_bytes=1000, archive_bytes=4000
    )

    sizes = [archive.stat().st_size for archive in (tmp_path / "warc").iterdir()]
    assert len(sizes) > 5 and max(sizes) < 5000
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path / "warc")).select("status", "payload")
    ) == [("ok", html.encode())]


def test_retried_task_overwrites_all_its_archives_regardless_of_row_order(tmp_path):
    members = [bytes([size]) * size for size in (60, 60, 60, 40, 40, 40, 250)]
    for permutation in (
        members,
        members[::-1],
        members[::3] + members[1::3] + members[2::3],
    ):
        write_archive_files(iter(permutation), str(tmp_path), "part", archive_bytes=100)
        assert b"".join(
            archive.read_bytes() for archive in sorted(tmp_path.iterdir())
        ) == b"".join(permutation)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        list(enumerate(["ab", "ab", "abc", "abc"])), "page_id long, html string"
    )

    write_archives(
        pages_df.withColumn("url", pages_df.html),
        str(tmp_path / "warc"),
        min_revisit_bytes=3,
    )

    record_types = collect_sorted_rows(
        read_archives(spark, str(tmp_path / "warc")).select("page_id", "record_type")
    )
    assert record_types == [
        (0, "response"),
        (1, "response"),
        (2, "response"),
        (3, "revisit"),
    ]


def test_reassembles_out_of_order_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    payload = bytes(range(256))
    block = format_chunked_response(payload, 100)
    base_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }

    def make_segments(record_id, total_length=len(block)):
        parts = [block[start : start + 33] for start in range(0, len(block), 33)]
        headers = [
            {**base_headers, "WARC-Record-ID": record_id},
            *({"warc-segment-origin-id": f"\r\n {record_id}"} for _ in parts[1:]),
        ]
        headers[-1]["WARC-Segment-Total-Length"] = total_length
        return [
            format_record({**headers[i], "WARC-Segment-Number": i + 1}, part)
            for i, part in enumerate(parts)
        ]

    # Synthetic records; all but the first are deliberately corrupted.
    records = [
        *reversed(make_segments("whole")),
        *make_segments("no first")[1:],
        *make_segments("no last")[:-1],
        *(record for i, record in enumerate(make_segments("gap")) if i != 4),
        *make_segments("too short", len(block) + 1),
        format_record({**base_headers, "WARC-Record-ID": "cut chunk"}, block[:-9]),
        format_record(
            {
                **base_headers,
                "WARC-Record-ID": "altered",
                "WARC-Payload-Digest": f"sha1:{digest(b'')}",
            },
            block,
        ),
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "gap",
            },
            b"",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[0][:-20])
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + b"\x1f\x8b"
    )

    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))

    assert collect_sorted_rows(records_df.select("record_id", "status", "payload")) == [
        (None, "damaged archive", None),
        (None, "damaged archive", None),
        ("altered", "wrong digest", payload),
        ("cut chunk", "bad framing", None),
        ("gap", "missing segment", None),
        ("no first", "missing segment", None),
        ("no last", "missing segment", None),
        ("orphan", "missing original", None),
        ("too short", "wrong length", None),
        ("whole", "ok", payload),
    ]
