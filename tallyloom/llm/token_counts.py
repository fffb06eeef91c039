"""Exact token counting with a tokenizer compiled into two finite-state transducers.

The first pre-tokenizes the text into pieces, and the second counts the tokens in each piece.
The tokens themselves are never materialized.
"""

import json
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    decode_code_points,
    segment_sums,
    get_string_buffers,
)
from tallyloom.llm.batches import Columns, add_text_columns, broadcast_model
from tallyloom.llm.merge_counter import BpeTokenCounter
from tallyloom.llm.piece_splitter import PreTokenizer, compile_splitter
from tallyloom.llm.transducers import transduce


@dataclass(frozen=True)
class CompiledTokenizer:
    splitter: PreTokenizer
    counter: BpeTokenCounter
    special_tokens: tuple[str, ...]
    # Each state takes 1.5 KB. A worker clears its cache once it exceeds this many states.
    cached_states: int = 100_000

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one and ends a piece."""
        if not self.special_tokens:
            return self._count_ordinary(texts)
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        parts = pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))
        part_counts = parts.value_lengths().to_numpy()
        return (
            segment_sums(
                self._count_ordinary(parts.flatten()), lengths_to_offsets(part_counts)
            )
            + part_counts
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        if self.counter.state_count > self.cached_states:
            self.counter.forget()
        data, offsets = get_string_buffers(texts)
        code_points, lead_bytes = decode_code_points(data)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        is_start[lead_bytes] = self.splitter.piece_starts(
            code_points, is_start[lead_bytes]
        )
        return segment_sums(transduce(self.counter, data, is_start[:-1]), offsets)


def compile_tokenizer(path: str) -> CompiledTokenizer:
    """Compile a byte-level BPE tokenizer from a local JSON file in the ``tokenizers`` format.

    Executors need neither the file nor that library. Settings that the transducers do not support
    raise ``ValueError`` instead of producing approximate counts.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    char_to_byte = byte_alphabet()
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option) for token in added_tokens for option in token_options
        )
        and char_to_byte.keys() <= model["vocab"].keys()
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(bytes(map(char_to_byte.get, part)) for part in pair) for pair in pairs
    ]
    special_tokens = tuple(token["content"] for token in added_tokens)
    return CompiledTokenizer(
        compile_splitter(), BpeTokenCounter(merges), special_tokens
    )


def count_tokens(docs: DataFrame, tokenizer: CompiledTokenizer) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns. No BOS or EOS tokens are added to the count.

    Both are 0 for null or empty text. Long texts are never truncated, and invalid UTF-8 bytes count
    as the replacement character. Each input row produces one output row, and existing columns with
    the same names are replaced. Empty input produces no rows.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    return add_text_columns(
        docs, partial(_count, tokenizer_bc), "n_bytes bigint, n_tokens bigint"
    )


def _count(tokenizer: Broadcast, texts: pa.Array) -> Columns:
    # Workers cache the broadcast value across tasks, so compiled transitions are reused.
    return {
        "n_bytes": np.diff(get_string_buffers(texts)[1]),
        "n_tokens": tokenizer.value.count(texts),
    }


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE files.

    Visible Latin-1 characters represent their own byte. Other bytes are assigned from U+0100 up.
    """
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + n): b for n, b in enumerate(remapped)
    }
