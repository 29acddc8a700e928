"""Encode and parse WARC records (ISO 28500), either uncompressed or as gzip members."""

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
# Gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, as written by GNU Wget.
_GZIP_HEADER = struct.Struct("<4s6x6sII")
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_GZIP_TRAILER = struct.Struct("<II")
_LINE_BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})
_READ_BYTES = 4096


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or contains an invalid WARC record."""


class Record(NamedTuple):
    """A WARC record with headers keyed by lowercase name and, if requested, its content block."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and percent-encoding line breaks in header values."""
    lines = [
        f"{name}: {value}".translate(_LINE_BREAKS)
        for name, value in headers
        if value is not None
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    uncompressed = b"".join([warc_header, _BLANK_LINE, block, _BLANK_LINE])
    compressed = zlib.compress(uncompressed, level=1, wbits=-zlib.MAX_WBITS)
    member_size = _GZIP_HEADER.size + len(compressed) + _GZIP_TRAILER.size
    gzip_header = _GZIP_HEADER.pack(
        _GZIP_WITH_EXTRA, _SKIP_LENGTHS, member_size, len(uncompressed)
    )
    return (
        gzip_header
        + compressed
        + _GZIP_TRAILER.pack(zlib.crc32(uncompressed), len(uncompressed))
    )


def split_http(record: Record) -> tuple[str | None, bytes | None]:
    """Return a record's HTTP status line and headers (None if it has no HTTP message) and its raw payload."""
    if record.block is None or not record.headers.get(
        "content-type", ""
    ).lower().startswith("application/http"):
        return None, record.block
    http_headers, _, payload = record.block.partition(_BLANK_LINE)
    return http_headers.decode("latin-1"), payload


def read_records(
    file: io.BufferedReader,
    start: int,
    end: int,
    predicate: Callable[[dict[str, str]], bool],
    with_blocks: bool,
) -> Iterator[Record]:
    """Yield records that start in the byte range and match ``predicate``, skipping the blocks of all others."""
    file.seek(start)
    while (offset := file.tell()) < end:
        if file.peek(1)[:1] == _GZIP_WITH_EXTRA[:1]:
            member = io.BufferedReader(_GzipMember(file), 1024)
            while member.peek(1):
                yield from _read_record(member, offset, predicate, with_blocks)
        else:
            yield from _read_record(file, offset, predicate, with_blocks)
    if file.tell() > end:
        raise MalformedArchiveError("the last record is cut short")


def _read_record(
    stream: BinaryIO, offset: int, predicate: Callable, with_blocks: bool
) -> Iterator[Record]:
    version = stream.readline(64)
    if version.isspace():
        return
    headers = _read_headers(stream) if version.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError(f"no record begins at byte {offset}")
    length = int(headers["content-length"])
    is_match = predicate(headers)
    block = None
    if is_match and with_blocks:
        block = stream.read(length)
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise MalformedArchiveError(
                f"the record at byte {offset} does not have its stated length"
            )
    else:
        stream.seek(length + len(_BLANK_LINE), io.SEEK_CUR)
    if is_match:
        yield Record(offset, headers, block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and the values of repeated headers with a comma."""
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMember(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's position. Once consumed, the file is at the member's end."""

    def __init__(self, file: BinaryIO):
        self._file, self._start = file, file.tell()
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._pending = file.read(_READ_BYTES)
        magic, extra, *sizes = _GZIP_HEADER.unpack_from(
            self._pending.ljust(_GZIP_HEADER.size)
        )
        self._packed, self._unpacked = (
            sizes
            if (magic, extra) == (_GZIP_WITH_EXTRA, _SKIP_LENGTHS)
            else (None, None)
        )
        self._position, self._ended = 0, False

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer) -> int:
        data = b""
        while not (data or self._ended):
            data = self._inflater.decompress(self._pending, len(buffer))
            self._pending, self._ended = (
                self._inflater.unconsumed_tail,
                self._inflater.eof,
            )
            if self._ended:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (data or self._pending):
                self._pending = self._file.read(_READ_BYTES)
                if not self._pending:
                    raise MalformedArchiveError(
                        f"the gzip member at byte {self._start} is cut short"
                    )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek forward. Seeking to the end skips decompression if the header provides the member's sizes."""
        target = offset + (self._position if whence == io.SEEK_CUR else 0)
        if target == self._unpacked:
            self._file.seek(self._start + self._packed)
            self._position, self._ended = target, True
        while self._position < target:
            if not self.read(min(target - self._position, 2**16)):
                raise MalformedArchiveError(
                    f"the record at byte {self._start} does not have its stated length"
                )
        return self._position
