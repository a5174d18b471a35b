"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

Fields = dict[str, str]
Record = tuple[Fields, Callable[[], bytes]]

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" (skip lengths) extra field, which holds the member size and the
# uncompressed size.
_SIZED_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_UINT32_PAIR = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + _UINT32_PAIR.size
_MAX_HEADER_BYTES = 1 << 24
_MEMBER_START_RE = re.compile(_GZIP_MAGIC + b"\x08")
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_CHUNK_BYTES = 1 << 16
_CONTROL_CHAR_RE = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME_RE = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")


class MalformedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def serialize_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize one WARC record, percent-encoding control characters in field values."""
    lines = ["WARC/1.1"]
    for name, value in fields:
        if not _FIELD_NAME_RE.fullmatch(name):
            raise ValueError(f"not a WARC field name: {name!r}")
        lines.append(f"{name}: {_CONTROL_CHAR_RE.sub(_percent_encode, value)}")
    lines.append(f"Content-Length: {len(block)}")
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standard gzip member that stores its size so readers can skip it."""
    body = zlib.compress(record, level, wbits=-15)
    member_size = _MEMBER_HEADER_BYTES + len(body) + _UINT32_PAIR.size
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    return b"".join(
        [
            _SIZED_MEMBER_PREFIX,
            _UINT32_PAIR.pack(member_size, len(record)),
            body,
            trailer,
        ]
    )


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record's header fields, keyed by lowercase name, and a lazy block reader.

    The reader is only valid until the next record is requested. Unread blocks are skipped in
    uncompressed files and left compressed in gzip members that store their size. Other gzip files
    must be decompressed to find the next record, but unread blocks are never kept in memory.
    """
    while (header := stream.read(_MEMBER_HEADER_BYTES)).startswith(
        _SIZED_MEMBER_PREFIX
    ):
        size, _ = _UINT32_PAIR.unpack(
            _require_length(header, _MEMBER_HEADER_BYTES)[len(_SIZED_MEMBER_PREFIX) :]
        )
        yield _parse_member_record(
            _require_length(header + stream.read(size - len(header)), size)
        )
    stream.seek(-len(header), io.SEEK_CUR)
    is_gzip = header.startswith(_GZIP_MAGIC)
    yield from _iter_stream_records(
        gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
    )


def scan_split(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records of a split, aligning `start` and `end` forward to record boundaries.

    Adjacent splits therefore yield each record exactly once. A file without one gzip member per
    record is not splittable, so all of its records belong to the first split.
    """
    file_size = file.seek(0, io.SEEK_END)
    aligned_start = _find_next_boundary(file, start, end) if start else 0
    if aligned_start < end:
        aligned_end = _find_next_boundary(file, end, file_size)
        file.seek(aligned_start)
        yield from scan_records(
            io.BufferedReader(_BoundedReader(file, aligned_end), 1 << 20)
        )


class _BoundedReader(io.RawIOBase):
    """File wrapper that reports EOF at offset `end`."""

    def __init__(self, file: BinaryIO, end: int) -> None:
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read(max(min(len(buffer), self._end - self._file.tell()), 0))
        buffer[: len(data)] = data
        return len(data)


def _find_next_boundary(file: BinaryIO, start: int, limit: int) -> int:
    """Return the offset of the first record's gzip member at or after `start`, or else `limit`."""
    for offset in range(start, limit, _CHUNK_BYTES):
        file.seek(offset)
        chunk = file.read(min(_CHUNK_BYTES, limit - offset) + len(_GZIP_MAGIC))
        for match in _MEMBER_START_RE.finditer(chunk):
            if _is_boundary(file, offset + match.start()):
                return offset + match.start()
    return limit


def _is_boundary(file: BinaryIO, start: int) -> bool:
    """Check that valid members run from `start` to EOF or past the maximum stored block size.

    An archive nested in a payload can appear verbatim in the compressed stream and look like a
    boundary, but never for more than one stored block.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(start)
    while file.tell() < min(file_size, start + _STORED_BLOCK_BYTES + 1):
        if not _skip_member(file):
            return False
    return True


def _skip_member(file: BinaryIO) -> bool:
    """Skip one gzip member and return whether it is valid and starts with a WARC record."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    try:
        while not decompressor.eof and (
            data := decompressor.unconsumed_tail or file.read(4096)
        ):
            prefix = (prefix + decompressor.decompress(data, _CHUNK_BYTES))[:5]
    except zlib.error:
        return False
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return decompressor.eof and prefix == b"WARC/"


def _parse_member_record(member: bytes) -> Record:
    decompressor = zlib.decompressobj(wbits=31)
    buffer = decompressor.decompress(member, 512)
    while BLANK_LINE not in buffer:
        chunk = decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
        if not chunk:
            raise MalformedArchiveError("a record's header has no end")
        buffer += chunk
    header, _, rest = buffer.partition(BLANK_LINE)
    fields, length = _parse_header(header)
    return fields, lambda: _require_length(
        rest + decompressor.decompress(decompressor.unconsumed_tail), length
    )


def _iter_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while header := _read_next_header(stream):
        fields, length = _parse_header(header)
        block_end = stream.tell() + length
        yield fields, lambda length=length: _require_length(stream.read(length), length)
        if stream.tell() < block_end:
            stream.seek(block_end - 1)
            _require_length(stream.read(1), 1)


def _read_next_header(stream: BinaryIO) -> bytes:
    header = bytearray()
    while len(header) < _MAX_HEADER_BYTES and (
        line := stream.readline(_MAX_HEADER_BYTES)
    ):
        if line.strip(b"\r\n"):
            header += line
        elif header:
            return bytes(header)
    if header:
        raise MalformedArchiveError("a record's header has no end")
    return b""


def _parse_header(header: bytes) -> tuple[Fields, int]:
    version, *lines = (
        _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace"))
        .rstrip("\r\n")
        .split("\n")
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise MalformedArchiveError(f"not a WARC header: {header[:60]!r}")
    return fields, int(fields["content-length"])


def _require_length(data: bytes, length: int) -> bytes:
    if len(data) < length:
        raise MalformedArchiveError("the archive ends inside a record")
    return data[:length]


def _percent_encode(character: re.Match[str]) -> str:
    return f"%{ord(character[0]):02X}"
