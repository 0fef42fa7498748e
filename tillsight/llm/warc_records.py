"""Parse and serialize WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_WBITS = 31
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_CHUNK_BYTES = 8192


class InvalidRecordError(ValueError):
    """Raised when no complete, valid record starts at the current stream position."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with header ``fields`` and a content ``block``. Field names are lowercased on read."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self, gzip_level: int | None) -> bytes:
        """Serialize the record, compressing it unless ``gzip_level`` is None."""
        headers = "".join(f"{name}: {value}\r\n" for name, value in self.fields.items())
        raw = (
            f"WARC/1.1\r\n{headers}Content-Length: {len(self.block)}\r\n\r\n".encode()
            + self.block
            + _DOUBLE_CRLF
        )
        if gzip_level is None:
            return raw
        compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
        return compressor.compress(raw) + compressor.flush()

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP headers if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def find_candidate_offsets(
    stream: BinaryIO, start: int, stop: int, gzipped: bool
) -> list[int]:
    """Return the offsets in [``start``, ``stop``) that match a record's magic bytes, including inside payloads."""
    magic = _GZIP_MAGIC if gzipped else _PLAIN_MAGIC
    stream.seek(start)
    content = stream.read(stop - start + len(magic) - 1)
    return [start + match.start() for match in re.finditer(re.escape(magic), content)]


def successor(
    stream: BinaryIO, offset: int, file_size: int, gzipped: bool
) -> int | None:
    """Return the end offset of the record at ``offset``, or None if no record starts there.

    The record's content is not held in memory.
    """
    stream.seek(offset)
    try:
        if gzipped:
            chunks = _inflate(stream)
            first_chunk = next(chunks, b"")
            for _ in chunks:
                pass
            return stream.tell() if first_chunk.startswith(_VERSION_LINES) else None
        block_end = _get_content_length(_read_header_fields(stream)) + stream.tell()
    except InvalidRecordError:
        return None
    stream.seek(min(block_end, file_size))
    return stream.tell() if stream.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF else None


def read_record(stream: BinaryIO, gzipped: bool) -> WarcRecord:
    """Read the record at the current position and advance the stream to the next record."""
    record_stream = io.BytesIO(b"".join(_inflate(stream))) if gzipped else stream
    fields = _read_header_fields(record_stream)
    block = record_stream.read(_get_content_length(fields))
    if record_stream.read(-1 if gzipped else len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        raise InvalidRecordError(
            "a record must end after its block, and a gzip member must hold just one"
        )
    return WarcRecord(fields, block)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            raise InvalidRecordError("malformed header line")
    return fields


def _get_content_length(fields: Mapping[str, str]) -> int:
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise InvalidRecordError("no content length")
    return int(fields["content-length"])


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current position, leaving the stream at the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = stream.read(_READ_CHUNK_BYTES)
        if not compressed:
            raise InvalidRecordError("the gzip member is cut off")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise InvalidRecordError("not a gzip member") from error
        if chunk:
            yield chunk
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
