"""Serialize and parse WARC records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from milepost.llm.zip_directory import CorruptArchiveError

GZIP, RAW_DEFLATE = 31, -15

_MAX_HEADER_LINE_BYTES = 2**24


class Record(NamedTuple):
    """A WARC record, with headers keyed by lowercase name and HTTP framing removed from the payload."""

    headers: dict[str, str]
    http_status: int | None
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that it can be read independently."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level=1, wbits=GZIP)
    return (
        compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n")
        + compressor.flush()
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records in an uncompressed WARC stream."""
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record doesn't begin with a WARC version")
        headers = _parse_header_fields(stream)
        if not re.fullmatch("[0-9]{1,12}", headers.get("content-length", "")):
            raise CorruptArchiveError("a record has no length")
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise CorruptArchiveError("a record is cut off")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield Record(
            headers, *(_extract_http_payload(block) if is_http else (None, block))
        )


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a stream incrementally. Supports multi-member gzip."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(wbits)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"compressed data is corrupt: {error}"
                ) from error
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise CorruptArchiveError("compressed data is cut off")


def as_stream(chunks: Iterable[bytes]) -> BinaryIO:
    return io.BufferedReader(_ChunkReader(chunks))


def escape_uri(url: str) -> str:
    """Percent-encode whitespace and control characters in a URL, as they would break a header."""
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def format_index_line(uri: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. The key reverses the host (SURT style) so that a site's pages sort together."""
    parts = re.match(r"[^:/]*://([^/?#]*)([^#]*)", uri.lower())
    key = (
        ",".join(reversed(parts[1].split("."))) + ")" + (parts[2] or "/")
        if parts
        else uri.lower()
    )
    return f"{key} {timestamp} {json.dumps({'url': uri, **fields})}\n"


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into the URL, archive file name, record offset and record length."""
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        return (
            fields.get("url"),
            fields["filename"],
            int(fields["offset"]),
            int(fields["length"]),
        )
    except (ValueError, LookupError, TypeError, AttributeError) as error:
        raise CorruptArchiveError(
            f"an index line can't be read: {line[:80]!r}"
        ) from error


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode("utf-8", "replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _extract_http_payload(block: bytes) -> tuple[int | None, bytes]:
    message = io.BytesIO(block)
    status_match = re.match(rb"HTTP/\S+ ([0-9]{3})", message.readline())
    is_chunked = (
        "chunked" in _parse_header_fields(message).get("transfer-encoding", "").lower()
    )
    body = message.read()
    return int(status_match[1]) if status_match else None, (
        _decode_chunked_body(body) if is_chunked else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding.

    Some crawlers store the decoded body but keep the Transfer-Encoding header. Such a body is returned unchanged.
    """
    message, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(?:;.*)?\r\n", message.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(message.read(int(size_match[1], 16)))
        message.readline()
    return body


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._pending = self._pending or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._pending))
        buffer[:size], self._pending = self._pending[:size], self._pending[size:]
        return size
