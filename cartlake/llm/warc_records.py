"""Serialize and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
END_OF_RECORD = b"\r\n\r\n"

_GZIP_WBITS = 31
_HEADER_LINES = re.compile(rb"WARC/\d+\.\d+\r\n(?:(?:[^\s:]+:|[ \t])[^\r\n]*\r\n)*")


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    header_lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{''.join(header_lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + END_OF_RECORD
    )
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


class ArchiveRange:
    """Reader for records that start within one byte range of a file. Records may extend past the range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._size = file, file.size()
        self.start, self.end = start, min(end, self._size)
        self._held = file.read_at(self.end - start + len(PLAIN_MAGIC), start)
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed record, including any embedded in a payload."""
        for match in re.finditer(
            re.escape(GZIP_MAGIC if self._compressed else PLAIN_MAGIC), self._held
        ):
            offset = self.start + match.start()
            if offset < self.end and (
                parsed := self.record_at(offset, with_block=False)
            ):
                yield offset, parsed[1]

    def record_at(
        self, offset: int, with_block: bool = True
    ) -> tuple[Record, int] | None:
        """Return the record at `offset` and the next record's offset, or None if no complete record starts there."""
        if not self._compressed:
            return _parse_record(self._read, offset, with_block)
        content, next_offset = self._inflate(offset)
        parsed = _parse_record(
            lambda start, size: content[start : start + size], 0, with_block
        )
        return (
            (parsed[0], next_offset) if parsed and parsed[1] == len(content) else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if offset + size <= self.start + len(self._held):
            return self._held[offset - self.start : offset - self.start + size]
        return self._file.read_at(size, offset)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress a gzip member and return its content and end offset.

        Stops early if the content does not start like a WARC record, as with an archived gzip download.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        try:
            while not decompressor.eof and (chunk := self._read(offset, 2**13)):
                content += decompressor.decompress(chunk)
                offset += len(chunk)
                if not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
                    return b"", offset
        except zlib.error:
            return b"", offset
        return bytes(content) if decompressor.eof else b"", offset - len(
            decompressor.unused_data
        )


def _parse_record(read_at, offset: int, with_block: bool) -> tuple[Record, int] | None:
    read_size = 2048
    while True:
        data = read_at(offset, read_size)
        header_match = _HEADER_LINES.match(data)
        if header_match and data.startswith(b"\r\n", header_match.end()):
            break
        if (
            not header_match
            or len(data) < read_size
            or b"\n" in data[header_match.end() :]
        ):
            return None
        read_size *= 8

    unfolded_header = (
        header_match[0]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    field_parts = (line.partition(":") for line in unfolded_header.split("\r\n")[1:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := fields.get("content-length", "")
    ):
        return None
    start = offset + header_match.end() + 2
    end = start + int(content_length)
    if read_at(end, len(END_OF_RECORD)) != END_OF_RECORD:
        return None
    return Record(
        fields, read_at(start, end - start) if with_block else b""
    ), end + len(END_OF_RECORD)
