"""Locate the members of a ZIP archive from its central directory (PKWARE's APPNOTE, 4.3)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# ZIP record signatures and struct formats. Unused fields are skipped as padding.
_END = _RecordLayout(b"PK\5\6", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\6\7", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\6\6", "<16xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\1\2", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<26xHH")

_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when an archive, index or record is malformed."""


class ZipMember(NamedTuple):
    """An archive member: ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start < 0 or size < 0 or start + size > file.size():
        raise CorruptArchiveError(
            f"bytes {start} to {start + size} lie outside the file"
        )
    return file.read_at(size, start)


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file, reading only its tail, central directory and local headers."""
    count, directory = _read_central_directory(file)
    offset = 0
    for _ in range(count):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(_CENTRAL_HEADER, directory, offset)
        offset += _CENTRAL_HEADER.size
        name = directory[offset : offset + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        extra = directory[offset + name_size : offset + name_size + extra_size]
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        offset += name_size + extra_size + comment_size
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")

        # The local header's name and extra fields may differ in length from those in the central directory.
        local_size = _LOCAL_HEADER.size
        start = (
            header_offset
            + local_size
            + sum(_unpack(_LOCAL_HEADER, read_range(file, header_offset, local_size)))
        )
        yield ZipMember(name, method, start, size)


def _read_central_directory(file: pa.NativeFile) -> tuple[int, bytes]:
    """Return the member count and the raw bytes of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    end_offset = _find_end_record(tail)
    disk, count, size, start, _ = _unpack(_END, tail, end_offset)
    locator_offset = end_offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        (zip64_end_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_offset)
        disk, count, size, start = _unpack(
            _ZIP64_END, read_range(file, zip64_end_offset, _ZIP64_END.size)
        )
    if disk:
        raise CorruptArchiveError("the package is spread over several files")
    return count, read_range(file, start, size)


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory record in ``tail``.

    The archive comment may also contain the signature, so use the first record whose comment ends at EOF.
    """
    offset = tail.find(_END.signature)
    while 0 <= offset <= len(tail) - _END.size:
        if offset + _END.size + _unpack(_END, tail, offset)[-1] == len(tail):
            return offset
        offset = tail.find(_END.signature, offset + 1)
    raise CorruptArchiveError("there is no end of a central directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Resolve values that overflowed 32 bits from the ZIP64 extra field, which stores only those values."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = list(
                struct.unpack_from(f"<{min(size, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + size :]
    if len(zip64_values) < values.count(_IN_ZIP64_FIELD):
        raise CorruptArchiveError("a ZIP64 extra field is missing or short")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value for value in values
    ]


def _unpack(layout: _RecordLayout, data: bytes, offset: int = 0) -> tuple[int, ...]:
    if not data.startswith(layout.signature, offset) or offset + layout.size > len(
        data
    ):
        raise CorruptArchiveError(
            f"a record with the signature {layout.signature!r} is missing"
        )
    return struct.unpack_from(layout.fields, data, offset)
