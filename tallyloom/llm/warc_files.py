"""Fault-tolerant WARC file reader: corruption drops only the affected records."""

import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_MAX_VERSION_LINE_BYTES = 16
_HEAD_END = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE)
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PACKED_STEP, _STEP = 1 << 13, 1 << 20


class Record(NamedTuple):
    """A WARC record's header (``head``) and content ``block``, or a read ``error``."""

    head: str | None = None
    block: bytes | None = None
    error: str | None = None


def read_records(
    stream: BinaryIO, file_size: int, is_gzipped: bool
) -> Iterator[Record]:
    """Yield every intact record in a file, plus one error per contiguous corrupt region."""
    chunks = _iter_gzip_members(stream, file_size) if is_gzipped else _plain(stream)
    error_reported = False
    for offset, section in groupby(chunks, itemgetter(0)):
        for record in _RecordSplitter(map(itemgetter(1), section)).records():
            if not record.error:
                yield record
            elif not error_reported:
                yield Record(
                    error=f"records are lost after byte {offset}: {record.error}"
                )
            error_reported = bool(record.error)


def _plain(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    return ((0, chunk) for chunk in iter(lambda: stream.read(_STEP), b""))


def _iter_gzip_members(
    stream: BinaryIO, file_size: int
) -> Iterator[tuple[int, bytes | zlib.error]]:
    """Yield decompressed chunks of the gzip members, keyed by the offset of their section.

    Each member that begins with a record starts a new section, so an incorrect Content-Length
    cannot overrun into the next one. A decompression error also ends a section, after which
    reading resumes at the next gzip magic number.
    """
    section_offset = 0
    while (member_offset := stream.tell()) < file_size:
        try:
            for chunk_index, chunk in enumerate(_decompress_member(stream)):
                if not chunk_index and chunk.startswith(b"WARC/"):
                    section_offset = member_offset
                yield section_offset, chunk
        except zlib.error as error:
            yield section_offset, error
            section_offset = stream.seek(
                _find_next_member(stream, member_offset + 1, file_size)
            )


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member, withholding the record terminator until the checksum passes."""
    decompressor = zlib.decompressobj(wbits=31)
    tail = b""
    while True:
        compressed = decompressor.unconsumed_tail or stream.read(_PACKED_STEP)
        content = tail + decompressor.decompress(compressed, _STEP)
        if decompressor.eof:
            stream.seek(-len(decompressor.unused_data), 1)
            yield content
            return
        if not compressed and content == tail:
            raise zlib.error("the file ends inside a gzip member")
        yield content[: -len(_RECORD_END)]
        tail = content[-len(_RECORD_END) :]


def _find_next_member(stream: BinaryIO, min_offset: int, file_size: int) -> int:
    for offset in range(min_offset, file_size, _PACKED_STEP):
        stream.seek(offset)
        if (
            index := stream.read(_PACKED_STEP + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        ) >= 0:
            return offset + index
    return file_size


class _RecordSplitter:
    """Splits a section into records, resuming at the next version line after a malformed one."""

    def __init__(self, chunks: Iterator[bytes | zlib.error]) -> None:
        self._pieces, self._data = chunks, bytearray()

    def records(self) -> Iterator[Record]:
        buffer = self._data
        try:
            while True:
                version_line = _VERSION_LINE.search(buffer)
                skipped = (
                    version_line.start()
                    if version_line
                    else max(len(buffer) - _MAX_VERSION_LINE_BYTES, 0)
                )
                at_end = not (version_line or self._read_on())
                if (buffer if at_end else buffer[:skipped]).strip():
                    yield Record(error="a record does not start with a version line")
                if at_end:
                    return
                del buffer[:skipped]
                if version_line:
                    record, consumed = self._first_record()
                    yield record
                    del buffer[:consumed]
        except zlib.error as error:
            yield Record(error=str(error))

    def _first_record(self) -> tuple[Record, int]:
        """Return the record at the start of the buffer and the number of bytes consumed."""
        buffer, search_start = self._data, 0
        while not (header_end := _HEAD_END.search(buffer, search_start)):
            search_start = max(len(buffer) - len(_RECORD_END), 0)
            if not self._read_on():
                return Record(error="a record ends inside its head"), len(buffer)
        header = bytes(buffer[: header_end.start()]).rstrip(b"\r")
        start = header_end.end()
        if not (length_match := _CONTENT_LENGTH.search(header)):
            return Record(error="a record has no Content-Length"), start
        end = start + int(length_match[1])
        while len(buffer) < end + len(_RECORD_END) and self._read_on():
            pass
        trailer = buffer[end : end + len(_RECORD_END)]
        if len(buffer) < end or not b"WARC/".startswith(trailer.lstrip(b"\r\n")):
            return (
                Record(error="a record does not end where its Content-Length says"),
                start,
            )
        return Record(header.decode(errors="replace"), bytes(buffer[start:end])), end

    def _read_on(self) -> bool:
        if isinstance(chunk := next(self._pieces, None), zlib.error):
            raise chunk
        self._data += chunk or b""
        return chunk is not None
