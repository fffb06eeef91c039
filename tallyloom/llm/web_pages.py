"""Parse a captured HTTP response into its headers and the page's title, links and text."""

import codecs
import re
from collections.abc import Iterable, Iterator

from tallyloom.llm.markup import parse_html, iter_tag_attributes, normalize_text
from tallyloom.llm.payloads import DecodedPayload

PAGE_SCHEMA = """
    status int, headers map<string, string>, title string, links array<string>, text string,
    error string, segment int, total_bytes bigint
"""

_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS = re.compile(r"HTTP/[\d.]+ +(\d{3})\b", re.ASCII)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# A segment is flushed at this size. Each link counts as its length plus a fixed overhead.
_MAX_SEGMENT_SIZE = 1 << 20
_LINK_OVERHEAD = 64


def parse_http_response(block: bytes) -> Iterator[dict]:
    """Parse a response into ``PAGE_SCHEMA`` rows. Only readable HTML and plain text get ``text``.

    A page with over a megabyte of text and links is split into several rows to bound memory use,
    numbered by ``segment`` starting at 1. The first row has the headers. The last has the text's
    ``total_bytes``, and an ``error`` if the payload could not be read completely.
    """
    header_end = _HEAD_END.search(block)
    status_line, *header_lines = (
        block[: header_end.start()].decode("latin-1").split("\n")
    )
    if not (status_match := _STATUS.match(status_line)):
        return iter([{}])
    headers = {}
    for name, _, value in (line.partition(":") for line in header_lines if ":" in line):
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    page = {"status": int(status_match[1]), "headers": headers}

    normalized_headers = {
        name.lower(): value.lower() for name, value in headers.items()
    }
    media_type, _, parameters = normalized_headers.get("content-type", "").partition(
        ";"
    )
    if (
        not (is_html := media_type.strip() in _HTML_TYPES)
        and media_type.strip() != "text/plain"
    ):
        return iter([page])
    payload = DecodedPayload(block[header_end.end() :], normalized_headers)
    chunks = _decode_content(payload, _detect_charset(payload, parameters, is_html))
    return _split_segments(
        page, parse_html(chunks) if is_html else ({"text": s} for s in chunks), payload
    )


def _split_segments(
    page: dict, fragments: Iterable[dict], payload: DecodedPayload
) -> Iterator[dict]:
    buffer = []
    buffer_size = 0
    segment_number = 1
    total_bytes = 0
    for fragment in fragments:
        if buffer_size >= _MAX_SEGMENT_SIZE:
            yield (row := page | _merge_fragments(buffer) | {"segment": segment_number})
            total_bytes += len(row["text"].encode())
            page = {}
            buffer = []
            buffer_size = 0
            segment_number = segment_number + 1
        buffer.append(fragment)
        links = fragment.get("links", ())
        title = fragment.get("title") or ""
        buffer_size += sum(
            map(len, (fragment["text"], title, *links))
        ) + _LINK_OVERHEAD * len(links)
    row = page | _merge_fragments(buffer) | {"error": payload.error}
    if segment_number > 1:
        row |= {
            "segment": segment_number,
            "total_bytes": total_bytes + len(row["text"].encode()),
        }
    yield row


def _merge_fragments(fragments: list[dict]) -> dict:
    page = (
        {"text": "".join([fragment["text"] for fragment in fragments])}
        if fragments
        else {}
    )
    if fragments and "links" in fragments[0]:
        titles = [
            fragment["title"] for fragment in fragments if fragment["title"] is not None
        ]
        page["title"] = normalize_text("".join(titles)) if titles else None
        page["links"] = [link for fragment in fragments for link in fragment["links"]]
    return page


def _detect_charset(payload: DecodedPayload, parameters: str, is_html: bool) -> str:
    """Detect the charset from the BOM, then Content-Type, then any meta tag; default to UTF-8."""
    first_chunk = next(iter(payload), b"")
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if first_chunk.startswith(bom):
            return charset
    if not (declared := _CHARSET.search(parameters)) and is_html:
        meta_attributes = iter_tag_attributes(
            (chunk.decode("latin-1") for chunk in payload), "meta"
        )
        declared = next(filter(None, map(_CHARSET.search, meta_attributes)), None)
    # By web convention, UTF-16 without a byte order mark is little-endian.
    return (
        re.sub("^utf-?16$", "utf-16-le", declared[1].lower()) if declared else "utf-8"
    )


def _decode_content(payload: DecodedPayload, charset: str) -> Iterator[str]:
    """Decode incrementally, falling back to UTF-8 once the charset proves unknown or unusable."""
    decoder, chunks = None, iter(payload)
    chunk = next(chunks, None)
    while chunk is not None:
        next_chunk = next(chunks, None)
        try:
            if not decoder:
                # Raises for non-text codecs such as base64.
                b"-".decode(charset, "replace")
                decoder = codecs.getincrementaldecoder(charset)("replace")
            text = decoder.decode(chunk, next_chunk is None)
        except (LookupError, ValueError):
            decoder = codecs.getincrementaldecoder("utf-8")("replace")
            text = decoder.decode(chunk, next_chunk is None)
        # Some codecs can produce lone surrogates, which cannot be stored in a table.
        yield text.encode(errors="replace").decode()
        chunk = next_chunk
