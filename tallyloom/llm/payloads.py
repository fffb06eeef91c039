"""Decode the chunked transfer encoding and compression of an HTTP payload, in bounded chunks."""

import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa

CHUNK_BYTES = 1 << 16

_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
# Maps Content-Encoding values to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
# Arrow discards a whole read that hits the end of a truncated capture, so keep reads small.
_ARROW_READ_BYTES = 1 << 10
# zlib wbits values for a stream with a gzip or zlib header, and for a raw deflate stream.
_WITH_HEADER = 32 + zlib.MAX_WBITS
_BARE = -zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"


class DecodedPayload:
    """A re-iterable stream of a payload's decoded bytes, with no limit on decompressed size.

    If the compressed data is corrupt or its encoding is unknown, iteration stops at that point and
    ``error`` holds the reason.
    """

    def __init__(self, payload: bytes, headers: dict[str, str]) -> None:
        if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_SIZE.match(
            payload
        ):
            payload = b"".join(_decode_chunked(payload))
        self._payload = payload
        self._encodings = headers.get("content-encoding", "").replace(",", " ").split()
        self.error: str | None = None

    def __iter__(self) -> Iterator[bytes]:
        offsets = range(0, len(self._payload), CHUNK_BYTES)
        chunks = (self._payload[offset : offset + CHUNK_BYTES] for offset in offsets)
        buffer = b""
        try:
            for encoding in reversed(self._encodings):
                chunks = _decompress(chunks, encoding)
            for chunk in chunks:
                if len(buffer := buffer + chunk) >= CHUNK_BYTES:
                    yield buffer
                    buffer = b""
        except (OSError, ValueError, zlib.error) as error:
            self.error = f"the payload cannot be unpacked: {error}"
        if buffer or not self.error:
            yield buffer


def _decompress(chunks: Iterator[bytes], encoding: str) -> Iterator[bytes]:
    if encoding == "identity":
        yield from chunks
    elif encoding in _ARROW_CODECS:
        source = io.BufferedReader(_ChunkReader(chunks))
        with pa.CompressedInputStream(source, _ARROW_CODECS[encoding]) as stream:
            yield from iter(lambda: stream.read(_ARROW_READ_BYTES), b"")
    elif encoding in ("gzip", "x-gzip", "deflate"):
        first_chunk = next(chunks, b"")
        # Many servers send "deflate" without the required zlib header.
        has_header = (
            first_chunk.startswith(_GZIP_MAGIC)
            or int.from_bytes(first_chunk[:2]) % 31 == 0
        )
        wbits = _BARE if encoding == "deflate" and not has_header else _WITH_HEADER
        yield from _inflate(chain([first_chunk], chunks), wbits)
    else:
        raise ValueError(f"its encoding {encoding!r} is unknown")


def _inflate(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress every member of the stream, ignoring trailing bytes after the last one."""
    decompressor = zlib.decompressobj(wbits)
    compressed = b""
    is_incomplete = False
    for chunk in chunks:
        compressed, content = compressed + chunk, b""
        while compressed or content:
            if decompressor.eof:
                if _GZIP_MAGIC.startswith(compressed):
                    break
                if not compressed.startswith(_GZIP_MAGIC):
                    return
                decompressor = zlib.decompressobj(wbits)
            if content := decompressor.decompress(compressed, CHUNK_BYTES):
                yield content
            compressed = decompressor.unused_data or decompressor.unconsumed_tail
            is_incomplete = not decompressor.eof
    if is_incomplete:
        raise ValueError("it is cut short")


def _decode_chunked(payload: bytes) -> Iterator[bytes]:
    position = 0
    while (size_match := _CHUNK_SIZE.match(payload, position)) and (
        length := int(size_match[1], 16)
    ):
        position = min(size_match.end() + length, len(payload))
        yield payload[size_match.end() : position]


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces, self._rest = chunks, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._pieces, b"")
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
