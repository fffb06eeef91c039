"""Tokenize a batch of texts into dictionary-encoded words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import to_string_array, get_string_buffers

_SPACE_BYTE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Split on ASCII whitespace, with or without lowercasing.
CASE_SENSITIVE = _build_translation_table(string.whitespace, fold_case=False)
CASE_INSENSITIVE = _build_translation_table(string.whitespace, fold_case=True)
# Split on every non-alphanumeric ASCII character, and lowercase.
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


class TokenizedTexts(NamedTuple):
    """A vocabulary (``terms``), token IDs (``numbers``) and per-text offsets (``bounds``)."""

    terms: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts using one of the translation tables above."""
    data, text_offsets = get_string_buffers(texts)
    normalized = data.tobytes().translate(translation_table)
    in_token = np.frombuffer(normalized, np.uint8) != _SPACE_BYTE

    is_continuation = np.zeros(len(in_token) + 1, bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:])

    token_offsets = np.concatenate([[0], np.cumsum(ends + 1 - starts)])
    encoded = pc.dictionary_encode(
        to_string_array(normalized.translate(None, b" "), token_offsets, pa.string())
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
