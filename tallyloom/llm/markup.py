"""Streaming extraction of the title, links and visible text from chunked HTML."""

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]*))""", re.IGNORECASE)
# A numeric character reference so long that it may exceed Python's int conversion limit.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
# Matches comments, hidden elements and tags. Each can match to end of input, avoiding backtracking.
_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*?(?:--!?>|\Z) )
           | (script|style|noscript|template) (?![^\s/>]) (?![^<>]*+(?<=/)>)
             .*? (?: </\1 (?![^\s/>]) [^>]*+>? | \Z )
           | (/?[a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Trailing text that the next chunk may complete into a tag or character reference.
_INCOMPLETE_TEXT = re.compile(r"(?:</?|&#?\w{0,200})?\Z")
# Block-level HTML elements, which start or end a line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd div dl dt figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul
    """.split()
)
# Buffer limits for an incomplete tag, and for other markup, where only the suffix is needed.
_LONGEST_TAG, _LONGEST_END = 1 << 20, 1 << 12
# Placeholder for text in adjacent chunks, so whitespace at chunk boundaries normalizes as usual.
_ADJACENT_TEXT_PLACEHOLDER = "_"


def parse_html(chunks: Iterable[str]) -> Iterator[dict]:
    """Yield each chunk's raw ``title`` (if any), raw ``links``, and ``text`` (one line per block).

    The concatenated output is independent of chunk boundaries, except that a link longer than
    about a million characters is split into several links.
    """
    prefix, has_title, in_title = "", False, False
    for parts, is_last in _split_markup(chunks):
        title, links = parts[0] if in_title else None, []
        lines = [[line] for line in prefix.split("\n")]
        lines[-1].append(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            tag = tag.lower() if tag else ""
            if lines[-1] and tag.removeprefix("/") in _BLOCK_TAGS:
                lines.append([])
            if in_title := tag == "title" and not has_title:
                title, has_title = text, True
            elif tag == "a" and (href_match := _HREF.search(attributes)):
                links.append(
                    href_match[href_match.lastindex].strip().replace("&amp;", "&")
                )
            if text:
                lines[-1].append(text)

        lines[-1].append("" if is_last else _ADJACENT_TEXT_PLACEHOLDER)
        text = "\n".join(
            filter(None, (normalize_text("".join(line)) for line in lines if line))
        )
        visible_text = text if is_last else text[:-1].rstrip()
        yield {"title": title, "links": links, "text": visible_text[len(prefix[:1]) :]}
        prefix = (
            visible_text and _ADJACENT_TEXT_PLACEHOLDER + text[len(visible_text) : -1]
        )


def iter_tag_attributes(chunks: Iterable[str], tag_name: str) -> Iterator[str]:
    """Yield the raw attribute string of each tag named ``tag_name``."""
    for parts, _ in _split_markup(chunks):
        tags = zip(parts[2::4], parts[3::4])
        yield from (
            attributes for tag, attributes in tags if tag and tag.lower() == tag_name
        )


def normalize_text(text: str) -> str:
    """Unescape HTML character references and collapse whitespace to single spaces."""
    if "&" in text:
        text = html.unescape(_OVERLONG_NUMBER.sub("\ufffd", text))
    # Fast path: most lines contain only single spaces and don't need to be split.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _split_markup(chunks: Iterable[str]) -> Iterator[tuple[list[str | None], bool]]:
    """Yield ``(parts, is_last)`` for each chunk, where ``parts`` comes from ``_MARKUP.split``."""
    tail = ""
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        complete, tail = (
            (tail + chunk, "")
            if next_chunk is None
            else _split_incomplete_tail(tail + chunk)
        )
        yield _MARKUP.split(complete), next_chunk is None


def _split_incomplete_tail(source: str) -> tuple[str, str]:
    """Split ``source`` into a complete prefix and a possibly incomplete tail.

    For oversized markup, the tail contains only what is needed to resume parsing it.
    """
    last_match = next(iter(deque(_MARKUP.finditer(source), maxlen=1)), None)
    if not last_match or last_match.end() < len(source):
        split_at = _INCOMPLETE_TEXT.search(source, max(len(source) - 256, 0)).start()
        return source[:split_at], source[split_at:]
    complete, markup, (hidden_tag, tag, attributes) = (
        source[: last_match.start()],
        last_match[0],
        last_match.groups(),
    )
    if len(markup) <= (_LONGEST_TAG if tag else 2 * _LONGEST_END):
        return complete, markup
    if not tag:
        opening = (
            f"<{hidden_tag}>"
            if hidden_tag
            else "<!-- " if markup.startswith("<!--") else "<?"
        )
        return complete, opening + markup[-_LONGEST_END:]
    if last_match.end(3) < last_match.end():
        return source, ""
    quote = next(
        q
        for q in ("", '"', "'")
        if not _MARKUP.match(f"{markup}{q}> ")[0].endswith(" ")
    )
    in_href = (href_match := _HREF.search(attributes)) and href_match.end() == len(
        attributes
    )
    return f"{source}{quote}>", f"<{tag[:16]} {'href' if in_href else 'other'}={quote}"
