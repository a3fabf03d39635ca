"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*chunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_LENGTH = re.compile(r"0*([0-9]{1,18})")

# Magic bytes at the start of a WARC record and of a gzip member.
_RECORD_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_FORMAT = zlib.MAX_WBITS | 16

# Read blocks in chunks of this size so that a corrupt Content-Length can't trigger an oversized allocation.
_READ_BYTES = 1 << 20

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

# A record's header fields, keyed by lowercase name, and its content block.
Record = tuple[dict[str, str], bytes]


class FramingError(ValueError):
    """Raised when data is truncated or doesn't match its declared framing."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"%b%b\r\n\r\n" % (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
        block,
    )


def salvage_records(archive: bytes, zipped: bool) -> Iterator[Record | None]:
    """Yield an archive's readable records, and one None for each corrupt region.

    After an error, parsing resumes at the next gzip magic bytes, or the next WARC magic bytes if not ``zipped``.
    """
    offset, error_reported = 0, False
    while offset >= 0:
        source = io.BytesIO(archive)
        source.seek(offset)
        gzip_reader = _GzipMemberReader(source)
        try:
            for record in parse_records(
                io.BufferedReader(gzip_reader) if zipped else source
            ):
                offset, error_reported = (
                    gzip_reader.start if zipped else source.tell()
                ), False
                yield record
            return
        except (FramingError, zlib.error):
            if not error_reported:
                yield None
        offset = archive.find(_GZIP_MAGIC if zipped else _RECORD_MAGIC, offset + 1)
        error_reported = True


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records until the end of the stream, raising ``FramingError`` on malformed input."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("no record begins here")
        headers, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        if not (length_match := _LENGTH.fullmatch(headers.get("content-length", ""))):
            raise FramingError("a record doesn't say how long it is")
        yield headers, _read_block(stream, int(length_match[1]))


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize a payload as an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [
            RESPONSE_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]),
        ]
    )


def extract_response_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunk framing, chunk extensions and trailers."""
    if not (separator := _BLANK_LINE.search(message)):
        raise FramingError("the head of the message doesn't end")
    if not _CHUNKED.search(message, 0, separator.end()):
        return message[separator.end() :]
    chunks, offset = [], separator.end()
    while size_line := _CHUNK_SIZE.match(message, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = size_line.end() + size
        if message[end : end + 2] != _LINE_END:
            break
        chunks.append(message[size_line.end() : end])
        offset = end + 2
    raise FramingError("a chunk is cut short")


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. Unlike ``gzip.open``, it exposes the current member's ``start`` offset."""

    def __init__(self, source: BinaryIO):
        self.start = source.tell()
        self._source = source
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content:
            if self._member.eof:
                self.start, self._member = self._source.tell(), zlib.decompressobj(
                    _GZIP_FORMAT
                )
            if not (compressed := self._source.read(io.DEFAULT_BUFFER_SIZE)):
                if self._source.tell() > self.start:
                    raise FramingError("a gzip member is cut short")
                break
            content = self._member.decompress(compressed, len(buffer))
            self._source.seek(
                -len(self._member.unused_data or self._member.unconsumed_tail),
                io.SEEK_CUR,
            )
        buffer[: len(content)] = content
        return len(content)


def _read_block(stream: BinaryIO, remaining: int) -> bytes:
    chunks = []
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_BYTES))):
            raise FramingError("a record is shorter than it says")
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks)
