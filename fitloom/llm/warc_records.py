"""Serialization and parsing of WARC records (ISO 28500), uncompressed or gzipped."""

import re
import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 2**20
_READ_CHUNK_BYTES = 2**20
_PEEK_BYTES = 640
_FOLDED_HEADER_PATTERN = re.compile(r"\r\n[ \t]+")
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}

# A gzip header with the extra field "sl", in which WARC writers store a member's compressed and
# uncompressed sizes. Readers that do not support the field ignore it.
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SIZES_SUBFIELD_HEADER = b"\x0c\x00sl\x08\x00"
_SIZES_FORMAT = "<II"
_SIZES_OFFSET = len(_GZIP_HEADER_PREFIX) + len(_SIZES_SUBFIELD_HEADER)
_GZIP_HEADER_BYTES = _SIZES_OFFSET + struct.calcsize(_SIZES_FORMAT)


def serialize_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Serialize a record as one gzip member.

    Null headers are omitted, and line breaks in headers are percent-encoded.
    """
    lines = [
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = header_text.encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    body += struct.pack(_SIZES_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(_SIZES_FORMAT, _GZIP_HEADER_BYTES + len(body), len(record))
    return _GZIP_HEADER_PREFIX + _SIZES_SUBFIELD_HEADER + sizes + body


class WarcRecordReader:
    """Reads records sequentially from byte offset `start`.

    After reading a record's headers, either read or skip its block. Skipping uses a seek if the
    file is uncompressed or stores its gzip member sizes. Otherwise the block is decompressed in
    chunks and discarded. Corrupt or truncated records raise `ValueError`.
    """

    def __init__(self, file: BinaryIO, start: int = 0):
        file.seek(start)
        is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(start)
        self._source = _GzipMemberStream(file) if is_gzip else _UncompressedStream(file)
        self._ahead = b""
        self.offset = start

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers by lowercase name, or None at EOF. Updates `offset`."""
        while not (buffer := self._ahead.lstrip(b"\r\n")):
            self._ahead = self._source.read(_PEEK_BYTES)
            if not self._ahead:
                return None
        self.offset = self._source.offset(unread=len(buffer))
        while HEADER_TERMINATOR not in buffer and len(buffer) < MAX_HEADER_BYTES:
            buffer += self._more(len(buffer))
        raw_headers, terminator, self._ahead = buffer.partition(HEADER_TERMINATOR)
        version, *lines = _FOLDED_HEADER_PATTERN.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
        headers: dict[str, str] = {}
        for line in lines:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        has_length = headers.get("content-length", "").isdecimal()
        if not (terminator and has_length and version.startswith("WARC/")):
            raise ValueError("not a WARC record")
        return headers

    def read_block(self, size: int) -> bytes:
        chunks, self._ahead = [self._ahead[:size]], self._ahead[size:]
        while size := size - len(chunks[-1]):
            chunks.append(self._more(size))
        return b"".join(chunks)

    def skip_block(self, size: int) -> None:
        size, self._ahead = size - len(self._ahead), self._ahead[size:]
        if size > 0 and not self._source.jump(size):
            while size:
                size -= len(self._more(size))

    def _more(self, max_bytes: int) -> bytes:
        chunk = self._source.read(min(max_bytes, _READ_CHUNK_BYTES))
        if not chunk:
            raise ValueError("the file ends inside a record")
        return chunk


class _UncompressedStream:
    def __init__(self, file: BinaryIO):
        self._file, self.read = file, file.read

    def offset(self, unread: int) -> int:
        return self._file.tell() - unread

    def jump(self, size: int) -> bool:
        _checked_seek(self._file, self._file.tell() + size)
        return True


class _GzipMemberStream:
    """Decompresses consecutive gzip members. A single read never crosses a member boundary."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._open_member()

    def offset(self, unread: int) -> int:
        return self._start

    def read(self, max_bytes: int) -> bytes:
        while self._inflater is not None:
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._open_member()
                continue
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(max_bytes, _PEEK_BYTES)
            )
            try:
                chunk = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise ValueError(f"damaged gzip data ({error})") from error
            if chunk:
                self._n_read += len(chunk)
                return chunk
            if not compressed:
                raise ValueError("the file ends inside a record")
        return b""

    def jump(self, size: int) -> bool:
        """Seek to the next member if this one is known to end after `size` bytes and a terminator."""
        if (
            self._sizes is None
            or self._n_read + size + len(HEADER_TERMINATOR) != self._sizes[1]
        ):
            return False
        _checked_seek(self._file, self._start + self._sizes[0])
        self._open_member()
        return True

    def _open_member(self) -> None:
        self._start, self._n_read, self._sizes = self._file.tell(), 0, None
        header = self._file.read(_GZIP_HEADER_BYTES)
        self._file.seek(self._start)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        has_extra_field = (
            header[:4] == _GZIP_HEADER_PREFIX[:4] and len(header) == _GZIP_HEADER_BYTES
        )
        if (
            has_extra_field
            and header[len(_GZIP_HEADER_PREFIX) : _SIZES_OFFSET]
            == _SIZES_SUBFIELD_HEADER
        ):
            self._sizes = struct.unpack_from(_SIZES_FORMAT, header, _SIZES_OFFSET)


def _checked_seek(file: BinaryIO, position: int) -> None:
    file.seek(position - 1)
    if not file.read(1):
        raise ValueError("the file ends inside a record")
