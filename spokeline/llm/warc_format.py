"""WARC record (ISO 28500) serialization and parsing. Payloads are read lazily."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import BinaryIO

# Header prefix of a gzip member whose "sl" extra field stores its compressed and uncompressed sizes.
_SIZED_GZIP_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_GZIP_HEADER_BYTES = len(_SIZED_GZIP_PREFIX) + 8
_MAX_LINE_BYTES = 1 << 24
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


def serialize_record(
    fields: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Serialize a record as a gzip member with its size in the header. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    lines = [
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    raw = header.encode() + block + b"\r\n\r\n"
    compressed = zlib.compress(raw, level, -zlib.MAX_WBITS)
    lengths = struct.pack("<II", _GZIP_HEADER_BYTES + len(compressed) + 8, len(raw))
    return (
        _SIZED_GZIP_PREFIX
        + lengths
        + compressed
        + struct.pack("<II", zlib.crc32(raw), len(raw))
    )


class WarcRecord:
    """A record with parsed header `fields`. Its content is readable until the iterator advances."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.fields = _read_fields(iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
        if not self.fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self.length = self.unread = int(self.fields["content-length"])

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The status code and headers of the record's HTTP message, if it has one."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, {}
        start_line = self._line().split()
        is_response = (
            len(start_line) > 1
            and start_line[0].startswith(b"HTTP/")
            and start_line[1].isdigit()
        )
        return int(start_line[1][:3]) if is_response else None, _read_fields(
            iter(self._line, b"")
        )

    def payload(self) -> bytes:
        """Return the HTTP body, dechunked and decompressed if possible, or the whole non-HTTP block."""
        _, http_headers = self.http
        body = self._stream.read(self.unread)
        self.unread -= len(body)
        if self.unread:
            raise EOFError("a record is cut off")
        try:
            if "chunked" in http_headers.get("transfer-encoding", "").lower():
                body = _decode_chunked_body(body)
            if http_headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
                body = zlib.decompress(body, 32 + zlib.MAX_WBITS)
        except (ValueError, zlib.error):
            # Many crawlers store the decoded body but keep the original encoding headers.
            return body
        return body

    def _line(self) -> bytes:
        line = self._stream.readline(min(self.unread, _MAX_LINE_BYTES))
        self.unread -= len(line)
        return line


def read_records(file: BinaryIO, size: int) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed or gzipped archive of `size` bytes.

    Unread content is skipped with a seek if the file is uncompressed or its gzip members store
    their size. Otherwise it has to be decompressed, but is never retained or decoded.
    """
    offset = 0
    while offset < size:
        file.seek(offset)
        header = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        if not (
            header.startswith(_SIZED_GZIP_PREFIX[:4])
            and header[12:-8] == _SIZED_GZIP_PREFIX[12:]
        ):
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=file) if header[0] == 0x1F else file
            )
            return
        offset += struct.unpack_from("<I", header, len(_SIZED_GZIP_PREFIX))[0]
        if not file.tell() < offset <= size:
            raise EOFError("a record is cut off")
        if record := next(
            _read_sequential_records(io.BufferedReader(_GzipMember(file), 1024)), None
        ):
            yield record


def _read_sequential_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:20]!r}")
        yield (record := WarcRecord(stream))
        if record.unread:
            stream.seek(record.unread - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise EOFError("a record is cut off")


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise EOFError("a record is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to an empty line, keyed by lowercase name. Repeated ones are comma-joined."""
    fields: dict[str, str] = {}
    name = None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)
