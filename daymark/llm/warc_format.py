"""Encode WARC 1.1 records (ISO 28500), one per gzip member, and read them from any byte offset in an archive."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

# A gzip member starts with two magic bytes followed by the compression method ID (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSIONS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 65535
_STEP_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


@dataclass(frozen=True)
class Record:
    """A WARC record stored in the gzip member at bytes ``offset:end``. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The message body if the block is an HTTP message, otherwise the whole block."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def to_gzip_member(
    headers: Mapping[str, object], block: bytes, level: int = 3
) -> bytes:
    """Encode a record as a gzip member. Headers set to None are omitted; the rest must not contain line breaks."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        _VERSIONS[0] + lines.encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WRAPPER,
    )


class ArchiveReader:
    """Buffered random access to the records of an open archive of ``size`` bytes."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that begin in ``start:stop``, even if they end past ``stop``.

        Ranges that partition a file yield each record exactly once.
        """
        offset = self._first_member(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop:
            record = self._record_at(offset)
            yield record
            offset = record.end
        # The next range would skip corruption near its start as a false gzip magic match, so report it here.
        self._check_chain(offset)

    def _first_member(self, start: int, stop: int) -> int | None:
        for chunk_start in range(start, stop, _STEP_BYTES):
            data = self._read(
                chunk_start, min(_STEP_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := data.find(GZIP_MAGIC, match_index + 1)) >= 0:
                try:
                    self._check_chain(chunk_start + match_index)
                except CorruptArchiveError:
                    continue
                return chunk_start + match_index
        return None

    def _check_chain(self, offset: int) -> None:
        """Validate consecutive records from ``offset`` until EOF or until they exceed the maximum stored block size.

        One valid record is not enough, because deflate stores a payload that is itself an archive verbatim.
        A block header interrupts that copy after every stored block, so a longer run cannot be inside a payload.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> Record:
        content, end = self._inflate(offset)
        header_bytes, _, body = content.partition(_BLANK_LINE)
        lines = (
            header_bytes.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")
        )
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines[1:])
        }
        length = headers.get("content-length", "")
        if not (
            content.startswith(_VERSIONS)
            and length.isdecimal()
            and body[int(length) :] == _BLANK_LINE
        ):
            raise CorruptArchiveError(
                f"The gzip member at byte {offset} is not exactly one WARC record."
            )
        return Record(offset, end, headers, body[: int(length)])

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WRAPPER)
        chunks = []
        position = offset
        try:
            while not decompressor.eof and (data := self._read(position, _STEP_BYTES)):
                chunks.append(decompressor.decompress(data))
                position += len(data)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"There is no sound gzip member at byte {offset}: {error}"
            ) from None
        if not decompressor.eof:
            raise CorruptArchiveError(
                f"The file ends inside the gzip member at byte {offset}."
            )
        return b"".join(chunks), position - len(decompressor.unused_data)

    def _read(self, offset: int, num_bytes: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if (
            offset < self._buffer_start
            or min(offset + num_bytes, self._size) > buffer_end
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(_BUFFER_BYTES), offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + num_bytes
        ]
