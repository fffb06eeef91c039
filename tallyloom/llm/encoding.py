"""Encode text as token ids. Requires the ``tokenizers`` library on the executors."""

import json
import os
import re
import string
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyloom.llm.arrays import lengths_to_offsets, ranges
from tallyloom.llm.token_counts import byte_alphabet
from tallyloom.llm.words import CASE_SENSITIVE, tokenize

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The preprocessing steps of a word tokenizer, which lowercase the text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A plain word is Latin letters then punctuation. The steps above only lowercase and split it.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LOWERCASE_LETTERS = "".join(filter(str.islower, _LETTERS))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]*[{_PUNCTUATION}]*$"
_BYTE_TO_CHAR = {byte: char for char, byte in byte_alphabet().items()}
_MAX_CACHED_WORD_LENGTH = 40


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Encoder:
    """Encode texts to the same ids as the ``tokenizers`` library, without adding special tokens.

    A word tokenizer never merges across whitespace, and most words repeat. For such tokenizers, the
    ids of up to ``remembered_words`` words are cached, at about 150 bytes per entry.
    """

    def __init__(self, path: str, remembered_words: int = 1_000_000) -> None:
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        self.works_wordwise = _is_word_tokenizer(json.loads(self._definition))
        self._remembered_words = remembered_words
        self._known: dict[str, bytes] = {}

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def tokens(self, text: str) -> list[str]:
        """Return a text's tokens as they appear in the vocabulary."""
        return self._library.encode(text, add_special_tokens=False).tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text."""
        if not self.works_wordwise:
            return _concat_packed_ids(
                [self._encode_text(text) for text in texts.to_pylist()]
            )
        if len(self._known) > self._remembered_words:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._known) > 0.75 * self._remembered_words:
                self._known.popitem()
        words = tokenize(texts, CASE_SENSITIVE)
        get_cached = self._known.get
        parts = pc.dictionary_encode(
            pa.concat_arrays(_split_trailing_punctuation(words.terms))
        )
        unique_parts = parts.dictionary.to_numpy(zero_copy_only=False)
        ids, offsets = _concat_packed_ids(
            [get_cached(word) or self._encode_word(word) for word in unique_parts]
        )
        ids, offsets = _take_lists(
            ids, offsets, parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        ids, offsets = _take_lists(ids, offsets[::2], words.numbers)
        return ids, offsets[words.bounds]

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._library.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        """Encode and cache a word. Lowercase words skip preprocessing, which is slower than BPE."""
        if word.strip(_LOWERCASE_LETTERS) or not word:
            ids = self._encode_text(word)
        else:
            byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
            ids = _pack_ids(
                [token.id for token in self._library.model.tokenize(byte_level_word)]
            )
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split plain words into lowercased letters and punctuation. Others become ``(word, "")``."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    letters = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    return [pc.if_else(is_plain, letters, words), pc.if_else(is_plain, punctuation, "")]


def _take_lists(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)[indices]
    return ids[ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_packed_ids(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), TOKEN_ID_DTYPE), lengths_to_offsets(
        sizes // TOKEN_ID_DTYPE.itemsize
    )


def _is_word_tokenizer(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not any(
            re.search(rf"\s|{_PLAIN_WORD_PATTERN}", token) for token in added_tokens
        )
        and not config["model"].get("dropout")
    )
