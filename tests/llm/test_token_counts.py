"""Tests for the compiled tokenizer, checked against the Hugging Face `tokenizers` library."""

import random
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import encoding, queries
from tallyloom.llm.token_counts import compile_tokenizer, count_tokens
from tallyloom.llm.transducers import transduce
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return encoding.tokenizer_path(name)


@pytest.fixture(scope="module")
def compiled():
    return compile_tokenizer(tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def reference_token_counts(reference_tokenizer, texts):
    return [
        len(ids)
        for ids in reference_tokenizer.encode_batch(
            list(texts), add_special_tokens=False
        )
    ]


def assert_same_counts(compiled_tokenizer, reference_tokenizer, texts):
    assert compiled_tokenizer.count(pa.array(texts)).tolist() == reference_token_counts(
        reference_tokenizer, texts
    )


def test_transduce_matches_sequential_run_of_non_synchronizing_transducer():
    rng = np.random.default_rng(0)
    transducer = SimpleNamespace(
        targets=np.column_stack([rng.permutation(7) for _ in range(3)]).ravel(),
        outputs=rng.integers(0, 100, 21),
        follow=lambda states, symbols: 3 * states + symbols,
    )
    symbols = rng.integers(0, 3, 20_000)
    restarts = rng.random(20_000) < 0.0005
    state, expected = 0, []
    for symbol, restart in zip(symbols, restarts):
        transition = transducer.follow(0 if restart else state, symbol)
        state = transducer.targets[transition]
        expected.append(transducer.outputs[transition])
    assert transduce(transducer, symbols, restarts).tolist() == expected


def test_counts_match_for_contractions_whitespace_and_special_tokens(compiled, library):
    rng = random.Random(0)
    fragments = [
        *"'''  \n\t\xa0\x1c\x85stmdrvellaA1٣!.-=_é日😀",
        "<|endoftext|>",
        "<|end",
        "====",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5_000)
    ]
    assert_same_counts(compiled, library, texts)


def test_counts_match_for_concatenated_tokens(compiled, library):
    rng = random.Random(1)
    texts = library.decode_batch(
        [rng.choices(range(50_256), k=3) for _ in range(4_000)]
    )
    assert_same_counts(
        compiled, library, [*texts, *(text.replace(" ", "") for text in texts)]
    )


def test_counts_match_for_long_runs_requiring_state_tracking(compiled, library):
    texts = [
        prefix + pattern * 20_001
        for pattern in (*"a-0 ", "ab", "abc")
        for prefix in ("", "b")
    ]
    assert_same_counts(compiled, library, texts)


@settings(max_examples=50, deadline=None)
@given(texts=st.lists(st.text(), min_size=1))
def test_counts_match_for_arbitrary_unicode(compiled, library, texts):
    assert_same_counts(compiled, library, texts)


def test_state_cache_eviction_does_not_change_counts(compiled, library):
    small_cache_tokenizer = replace(compiled, cached_states=1)
    for text in ("The first sentence.", "And the second, longer sentence."):
        assert_same_counts(small_cache_tokenizer, library, [text])
    assert small_cache_tokenizer.counter.state_count < 100


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(tokenizer_path("word_bpe_49k.json"))


def test_counts_match_for_edge_case_texts(spark, compiled, library):
    counts_df = count_tokens(
        documents(spark, dict(enumerate(EDGE_CASE_TEXTS))), compiled
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    byte_lengths = [len(text.encode()) for text in texts]
    expected = list(
        zip(range(len(texts)), byte_lengths, reference_token_counts(library, texts))
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_sample_corpus_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, library
):
    expected_counts = reference_token_counts(library, sample_texts.values())
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sorted(
        (doc_id, len(text.encode()), n_tokens, n_tokens > 512)
        for (doc_id, text), n_tokens in zip(sample_texts.items(), expected_counts)
    )
