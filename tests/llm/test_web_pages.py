"""Tests for parsing HTTP responses and HTML. All responses, including malformed ones, are synthetic."""

import gzip
import tracemalloc
import zlib
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.markup import parse_html
from tallyloom.llm.web_pages import parse_http_response
from tests.llm.corpus import SAMPLE_HTML, http

ENCODING_HEADERS = [
    "Transfer-Encoding: chunked",
    *(
        f"Content-Encoding: {name}"
        for name in ("gzip", "deflate", "br", "zstd", "br, gzip")
    ),
]
MARKUP_FRAGMENTS = [
    *"<>/\"'= \n-a",
    *"<p> <br/> <title> <script> </script> <!-- --> &amp; &#65;".split(),
]


def extract_page_text(block):
    (page,) = parse_http_response(block)
    return page.get("text")


def test_extracts_title_links_and_visible_text():
    (page,) = parse_http_response(http(SAMPLE_HTML.encode()))
    assert {name: page[name] for name in ("title", "links", "text")} == {
        "title": "Café",
        "links": ["/a?b=1&c=2"],
        "text": "Café\nOne bold word, 1 < 2\nTwo",
    }


@pytest.mark.parametrize(
    "block, text",
    [
        (http(b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"), "café"),
        (http(b'<meta charset="cp1252">\x80'), "€"),
        (
            http(b"caf\xc3\xa9 \xff", "content-type: TEXT/HTML; charset=nonsense"),
            "café \ufffd",
        ),
        (http(b"<p>as is", "Content-Type: text/plain"), "<p>as is"),
        (
            http(b"3\r\n<p>\r\n2;x\r\nab\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "ab",
        ),
        (http(gzip.compress(b"<p>packed"), "Content-Encoding: gzip"), "packed"),
        (http(b"not packed", "Content-Encoding: gzip"), None),
        (http(b"\x89PNG", "Content-Type: image/png"), None),
        (http(b"seen<a b='" * 50_000), "seen"),
        (http(b"&#65;&#%b;" % (b"9" * 5_000)), "A\ufffd"),
        (b"no HTTP at all", None),
        (
            http(
                b"<!-- <meta charset=koi8-r> %b--><META charset=cp1251>\xe4"
                % (b"x" * 99_999)
            ),
            "д",
        ),
        (http(b'<script charset="cp1251"></script>\xc3\xa9'), "é"),
        (http(b"YQ==", "Content-Type: text/plain; charset=base64"), "YQ=="),
        (
            http("é".encode("utf-16-le"), "Content-Type: text/plain; charset=UTF-16"),
            "é",
        ),
        (http(("-" + "é" * 99_999).encode()), "-" + "é" * 99_999),
    ],
    ids=range(16),
)
def test_decodes_payload_according_to_headers(block, text):
    assert extract_page_text(block) == text


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<template-card>card </template-card>", "card rest"),
        ("<style-guide>guide </style-guide>", "guide rest"),
        ('<script src="a.js"/>', "rest"),
        ("<script>a = '</scripts>'</script id=1>", "rest"),
        ("<!-->", "rest"),
        ("<!-- note --!>", "rest"),
    ],
)
def test_detects_boundaries_of_hidden_elements_and_comments(markup, text):
    assert next(parse_html([f"{markup}rest"]))["text"] == text


@pytest.mark.parametrize(
    "payload, encoding",
    [
        (gzip.compress(b"one ") + gzip.compress(b"two"), "gzip"),
        (
            gzip.compress(b"one ") + gzip.compress(b"") * 5_000 + gzip.compress(b"two"),
            "gzip",
        ),
        (gzip.compress(b"one two") + b"\r\n", "x-gzip"),
        (gzip.compress(b"one two three", 0).partition(b" three")[0], "gzip"),
        (zlib.compress(b"one two"), "deflate"),
        (zlib.compress(b"one two", wbits=-zlib.MAX_WBITS), "deflate"),
        (pa.compress(b"one two", "brotli", asbytes=True), "br"),
        (pa.compress(b"one two", "zstd", asbytes=True), "zstd"),
        (
            gzip.compress(pa.compress(b"one two", "brotli", asbytes=True)),
            "br, identity, GZIP",
        ),
    ],
    ids="two-members many-members trailing cut deflate bare-deflate br zstd stacked".split(),
)
def test_decompresses_all_available_text(payload, encoding):
    assert (
        extract_page_text(http(payload, f"Content-Encoding: {encoding}")) == "one two"
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16-le", "utf-16-be"])
def test_byte_order_mark_overrides_header_charset(encoding):
    block = http(
        "\ufeff<p>café".encode(encoding), "Content-Type: text/html; charset=ISO-8859-1"
    )
    assert extract_page_text(block) == "café"


@settings(max_examples=200, deadline=None)
@given(st.binary(), st.sampled_from([*ENCODING_HEADERS, ":"]))
def test_arbitrary_payload_does_not_raise(body, header):
    assert next(parse_http_response(http(body, header)))["status"] == 200


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*MARKUP_FRAGMENTS, "<a href=", "<b "]), max_size=30),
    st.integers(1, 9),
)
def test_parsing_is_independent_of_chunk_boundaries(tokens, chunk_size):
    source = "".join(tokens)
    (expected,) = parse_html([source])
    parts = list(parse_html(["", *map("".join, batched(source, chunk_size))]))
    assert "".join(part["text"] for part in parts) == expected["text"]
    assert "".join(part["title"] or "" for part in parts) == (expected["title"] or "")
    assert [link for part in parts for link in part["links"]] == expected["links"]


@pytest.mark.parametrize(
    "encoding, opening, filler, closing, is_kept",
    [
        ("gzip", "<p>", "x", "", True),
        ("br", "<title>", "x", "</title>", True),
        ("zstd", '<a href="', "x", '">', True),
        ("gzip", "<p>", " ", "", False),
        ("gzip", "<!--", "x", "-->", False),
        ("gzip", "<script>", "x", "</script>", False),
        ("gzip", "<img src='", "x", "'>", False),
    ],
)
def test_streams_50_mb_payload_with_peak_memory_under_10_mb(
    encoding, opening, filler, closing, is_kept
):
    source = f"{opening}{filler * 50_000_000}{closing}<p>end".encode()
    payload = pa.Codec(encoding.replace("br", "brotli"), 1).compress(
        source, asbytes=True
    )
    tracemalloc.start()
    try:
        filler_count = 0
        for page in parse_http_response(http(payload, f"Content-Encoding: {encoding}")):
            filler_count += "".join([page["text"], *page["links"]]).count(filler)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        filler_count == is_kept * 50_000_000
        and page["text"].endswith("end")
        and not page["error"]
    )
    assert peak < 10_000_000
