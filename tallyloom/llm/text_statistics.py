"""Exact word, line and repetition statistics shared by the quality filters."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    segment_sums,
    get_string_buffers,
)
from tallyloom.llm.words import CASE_SENSITIVE, TokenizedTexts, tokenize

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"


def count_bytes(texts: pa.Array, byte_set: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``byte_set``."""
    data, offsets = get_string_buffers(texts)
    flags = data.tobytes().translate(bytes(byte in byte_set for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), offsets))


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return whether each text contains a match for an RE2 pattern."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


class TextProfile:
    """A batch of texts split into lines on ``\\n`` and into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self.lines: pa.Array = line_lists.flatten()
        self.line_bounds = lengths_to_offsets(line_lists.value_lengths().to_numpy())
        self.words: TokenizedTexts = tokenize(self.lines, CASE_SENSITIVE)
        self.word_bounds = self.words.bounds[self.line_bounds]
        self.line_words = np.diff(self.words.bounds)
        self.n_words = np.diff(self.word_bounds)

    def over_lines(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(line_values, self.line_bounds)

    def over_words(self, term_values: np.ndarray) -> np.ndarray:
        """Sum values over each text's words, given one value per distinct term."""
        return segment_sums(term_values[self.words.numbers], self.word_bounds)

    @cached_property
    def term_chars(self) -> np.ndarray:
        return pc.utf8_length(self.words.terms).to_numpy()

    @cached_property
    def line_chars(self) -> np.ndarray:
        """Total number of characters in each line's words."""
        return segment_sums(self.term_chars[self.words.numbers], self.words.bounds)

    @cached_property
    def line_symbols(self) -> np.ndarray:
        return count_bytes(self.lines, SYMBOLS)

    @cached_property
    def line_repeats(self) -> np.ndarray:
        """Mask of non-blank lines that duplicate an earlier line in the same text."""
        line_ids = pc.dictionary_encode(self.lines).indices.to_numpy()
        keys = get_parent_indices(self.line_bounds) * len(line_ids) + line_ids
        return pd.Series(keys).duplicated().to_numpy() & (self.line_words > 0)

    def repeated_words(self, max_n: int) -> list[np.ndarray]:
        """Count the words covered by n-grams repeated within each text, for n = 1 to ``max_n``."""
        term_ids = self.words.numbers
        text_ids = get_parent_indices(self.word_bounds)
        ngram_ids, results = text_ids, []
        for last_offset in range(max_n):
            count = max(len(term_ids) - last_offset, 0)
            # Encode each n-gram by its prefix id and last term id, so comparisons are exact.
            ngram_ids = pd.factorize(
                ngram_ids[:count] * len(term_ids) + term_ids[last_offset:]
            )[0]
            same_text = text_ids[:count] == text_ids[last_offset:]
            is_repeated = same_text & (
                np.bincount(ngram_ids[same_text], minlength=count)[ngram_ids] > 1
            )
            covered = np.zeros(len(term_ids), bool)
            for offset in range(last_offset + 1):
                covered[offset : offset + count] |= is_repeated
            results.append(segment_sums(covered, self.word_bounds))
        return results
