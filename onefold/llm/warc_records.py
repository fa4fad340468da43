"""Low-level WARC (ISO 28500) I/O: serialize records and stream them from a file or byte range."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

READ_BYTES = 1 << 12
# Maximum bytes to decompress at a time when scanning for the end of a header and when skipping a block.
HEADER_STEP, BLOCK_STEP = 1 << 9, 1 << 20
MAX_HEADER_BYTES = 1 << 26
GZIP_LEVEL = 3

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Gzip header with the "sl" (skip lengths) extra field: the member's compressed and uncompressed sizes.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_LENGTHS_FORMAT = "<II"
_LENGTHS_OFFSET = len(_MEMBER_START + _SKIP_LENGTH_FIELD)
_MEMBER_HEADER_BYTES = _LENGTHS_OFFSET + struct.calcsize(_LENGTHS_FORMAT)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class SplitBoundaryError(RuntimeError):
    """Raised when a valid file cannot be split at an offset, for example inside a nested archive."""


def format_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, as its own gzip member if compressed. Control characters in headers are percent-encoded."""
    fields = (
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in headers.items()
    )
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    member_body = zlib.compress(record, GZIP_LEVEL, _GZIP_FORMAT)[len(_MEMBER_START) :]
    skip_lengths = struct.pack(
        _LENGTHS_FORMAT, _MEMBER_HEADER_BYTES + len(member_body), len(record)
    )
    return _MEMBER_START + _SKIP_LENGTH_FIELD + skip_lengths + member_body


def parse_fields(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its first line and its fields, keyed by lowercase name.

    Values of repeated fields are joined with commas.
    """
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. A body that is already decoded or truncated is returned unchanged."""
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[size_match.end() : end])
        pos = end + 2
    return body


def read_range(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[dict[str, str], RecordReader]]:
    """Yield ``(fields, reader)`` for each record with an ``offset`` in ``[start, end)``, with the reader at its block.

    Reading starts at the first offset that parses as a record header. Payload bytes can cause a false
    match, so the preceding range, which knows where its last record ends, validates that offset and
    raises ``SplitBoundaryError`` on a mismatch. Adjacent ranges therefore never silently produce
    missing, duplicate or spurious records.
    """
    first_offset = _find_record(file, start, end) if start else 0
    if first_offset == end:
        return
    reader = RecordReader(file, first_offset)
    for fields in reader.headers():
        if reader.offset >= end:
            break
        yield fields, reader
    if _find_record(file, end, file.seek(0, 2)) != reader.offset:
        raise SplitBoundaryError(f"a payload after byte {end} looks like a record")


def _find_record(file: BinaryIO, start: int, end: int) -> int:
    """Return the first offset in ``[start, end)`` with a parseable header, or ``end`` if there is none."""
    prefix, marker = (
        (b"", _MEMBER_START[:3]) if _is_compressed(file) else (b"\n", b"WARC/")
    )
    for chunk_start in range(start, end, BLOCK_STEP):
        file.seek(chunk_start - len(prefix))
        chunk = file.read(min(BLOCK_STEP, end - chunk_start) + len(prefix + marker) - 1)
        for match in re.finditer(re.escape(prefix + marker), chunk):
            reader = RecordReader(file, candidate_offset := chunk_start + match.start())
            with suppress(ValueError, zlib.error):
                if next(reader.headers(), None) and reader.offset == candidate_offset:
                    return candidate_offset
    return end


def _is_compressed(file: BinaryIO) -> bool:
    file.seek(0)
    return file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


class RecordReader:
    """Streaming reader for plain or gzipped WARC files. A block is decoded only when ``block`` is called.

    Unread blocks are skipped with a seek in plain files and in gzip members with skip lengths. In
    other gzip files they must be decompressed, and are discarded chunk by chunk.

    ``offset`` is the last position from which a new reader could reach the current record. This is the
    start of the record, unless it begins inside a gzip member. After the last record it is the file size.
    """

    def __init__(self, file: BinaryIO, offset: int = 0):
        self._file = file
        self._size = file.seek(0, 2)
        self._compressed = _is_compressed(file)
        self.offset = self._member_start = file.seek(offset)
        self._buffer = bytearray()
        self._unread = 0
        self._inflater = None
        # End offset and remaining uncompressed bytes of the current member, if it has skip lengths.
        self._member_end = self._member_left = 0

    def headers(self) -> Iterator[dict[str, str]]:
        """Yield the header fields of each record. Raises ``ValueError`` if the file is corrupt or truncated."""
        while header := self._next_header():
            version, fields = parse_fields(header)
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"not a WARC header: {header[:60]!r}")
            self._unread = int(fields["content-length"]) + len(_BLANK_LINE)
            yield fields
            self._skip()

    def block(self) -> bytes:
        while len(self._buffer) < self._unread:
            self._require(self._unread - len(self._buffer))
        block = bytes(self._buffer[: self._unread])
        if not block.endswith(_BLANK_LINE):
            raise ValueError("a record does not end where its Content-Length says")
        return block.removesuffix(_BLANK_LINE)

    def _next_header(self) -> bytes:
        if not self._reach_record():
            return b""
        search_start = 0
        while (end := self._buffer.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._buffer) - len(_BLANK_LINE), 0)
            if search_start > MAX_HEADER_BYTES or not self._fill(HEADER_STEP):
                raise ValueError("a header has no end")
        header = bytes(self._buffer[:end])
        del self._buffer[: end + len(_BLANK_LINE)]
        return header

    def _reach_record(self) -> bool:
        """Skip whitespace, advance ``offset``, and return whether another record follows."""
        prev_member_start = self._member_start
        while not (remaining := self._buffer.lstrip()):
            self._buffer.clear()
            if not self._fill(HEADER_STEP):
                self.offset = self._size
                return False
        self._buffer = remaining
        if not self._compressed:
            self.offset = self._file.tell() - len(remaining)
        elif self._member_start != prev_member_start:
            self.offset = self._member_start
        return True

    def _skip(self) -> None:
        while self._unread > len(self._buffer):
            self._unread -= len(self._buffer)
            self._buffer.clear()
            if self._compressed and self._member_left != self._unread:
                self._require(min(self._unread, BLOCK_STEP))
                continue
            end = (
                self._member_end
                if self._compressed
                else self._file.tell() + self._unread
            )
            if end > self._size:
                raise ValueError("the file ends inside a record")
            self._file.seek(end)
            self._inflater, self._unread = None, 0
        del self._buffer[: self._unread]

    def _require(self, max_bytes: int) -> None:
        if not self._fill(max_bytes):
            raise ValueError("the file ends inside a record")

    def _fill(self, max_bytes: int) -> bool:
        """Append up to ``max_bytes`` of uncompressed data to the buffer and return whether any was read."""
        content = (
            self._inflate(max_bytes) if self._compressed else self._file.read(max_bytes)
        )
        self._buffer += content
        return bool(content)

    def _inflate(self, max_bytes: int) -> bytes:
        content = b""
        while not content and (self._inflater or self._open_member()):
            compressed_chunk = self._inflater.unconsumed_tail or self._file.read(
                READ_BYTES
            )
            content = self._inflater.decompress(compressed_chunk, max_bytes)
            self._member_left -= len(content)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed_chunk and not content:
                raise ValueError("the file ends inside a gzip member")
        return content

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        has_lengths = (
            header[:4] == _MEMBER_START[:4]
            and header[len(_MEMBER_START) : _LENGTHS_OFFSET] == _SKIP_LENGTH_FIELD
        )
        has_lengths = has_lengths and len(header) == _MEMBER_HEADER_BYTES
        size, self._member_left = (
            struct.unpack(_LENGTHS_FORMAT, header[_LENGTHS_OFFSET:])
            if has_lengths
            else (0, 0)
        )
        self._member_start, self._member_end = start, start + size
        self._inflater = zlib.decompressobj(_GZIP_FORMAT) if header else None
        return bool(header)
