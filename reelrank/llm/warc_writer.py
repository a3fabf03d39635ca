"""Write web pages as WARC archives, deduplicating payloads with revisit records and segmenting large records."""

import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    lpad,
    octet_length,
    sha1,
    struct,
    substring,
    transform,
    translate,
)

from reelrank.llm.task_files import make_folder, whole_file
from reelrank.llm.warc_format import (
    RESPONSE_HEAD,
    format_chunked_response,
    format_record,
)
from reelrank.operators.scale.joins import lookup_join
from reelrank.operators.scale.sizes import store
from reelrank.sources.files import staged
from reelrank.sources.scratch import scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3

# The radix-32 alphabet used by Spark's conv, and the RFC 4648 base32 alphabet.
_RADIX_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    path: str,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 4096,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> int:
    """Atomically write ``page_id``, ``url`` and ``html`` to a new folder and return the number of pages.

    Each record is one gzip member, and an archive exceeds ``archive_bytes`` by less than one member. Among pages
    sharing a payload of at least ``min_revisit_bytes``, the one with the lowest id and URL is written as the response
    and the rest as revisits. Blocks larger than ``segment_bytes`` are split into continuation records, which roll
    over to the next archive when one is full. Null html becomes an empty payload, a missing URL becomes
    ``about:blank``, and a null id is omitted. Duplicate rows produce duplicate records; other columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", payload_digest(col("payload")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts = []

        def iter_gzip_members() -> Iterator[bytes]:
            for batch in batches:
                row_counts.append(batch.num_rows)
                for page in batch.to_pylist():
                    for record in _build_page_records(
                        page, date, segment_bytes, chunk_bytes
                    ):
                        yield gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)

        write_archive_files(
            iter_gzip_members(),
            folder,
            f"part-{TaskContext.get().partitionId():06d}",
            archive_bytes,
        )
        yield pa.record_batch({"pages": [sum(row_counts)]})

    with staged(spark, path) as staging_path, scratch_scope():
        folder = make_folder(spark, staging_path)
        by_digest = pages.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        digest_counts = by_digest.agg(
            F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
        )
        with_originals = lookup_join(
            pages, store(digest_counts.filter("n > 1").drop("n")), "digest", "left"
        )
        return (
            with_originals.mapInArrow(write_partition, "pages long")
            .agg(F.sum("pages"))
            .first()[0]
            or 0
        )


def write_archive_files(
    members: Iterator[bytes], folder: str, prefix: str, archive_bytes: int
) -> None:
    """Write gzip members to numbered files, rolling over when the total size passes a multiple of ``archive_bytes``.

    Runs on executors. The file count is independent of member order, so a retry overwrites all of a failed task's files.
    """
    member = next(members, None)
    bytes_written = 0
    file_number = 0
    while member:
        with whole_file(folder, f"{prefix}-{file_number:04d}.warc.gz") as archive:
            file_number += 1
            while member and bytes_written + len(member) <= file_number * archive_bytes:
                bytes_written += archive.write(member)
                member = next(members, None)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32."""

    def hex_to_base32(hex_digits: Column) -> Column:
        parts = (
            lpad(conv(substring(hex_digits, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*parts), _RADIX_32_DIGITS, _BASE32_DIGITS)

    # Bind the hash to a lambda argument so that it is computed once for all four parts.
    return transform(array(sha1(payload)), hex_to_base32)[0]


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    record_id = _record_id(page["page_id"], page["url"], page["digest"])
    original = page["original"] or page
    original_id = _record_id(original["page_id"], original["url"], page["digest"])
    common_headers = {"WARC-Date": date, "WARC-Target-URI": _escape_uri(page["url"])}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id != record_id:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield format_record(headers, RESPONSE_HEAD)
        return

    block = format_chunked_response(page["payload"], chunk_bytes)
    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield format_record({**headers, "WARC-Segment-Number": 1 if rest else None}, first)
    for number, segment in enumerate(rest, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, number),
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(rest) + 1 else None
            ),
        }
        yield format_record(continuation_headers, segment)


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL can't break a header."""
    return quote(url or "about:blank", safe=string.punctuation)
