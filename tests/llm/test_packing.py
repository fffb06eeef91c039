"""Tests for sequence packing, checked against reference Karmarkar-Karp and a tokenizer round trip."""

import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tallyloom.llm.differencing import Piece, difference, pack_bins
from tallyloom.llm.encoding import TOKEN_ID_DTYPE, Encoder, tokenizer_path
from tallyloom.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    make_dirty_documents,
)

TOKENIZER_FILES = (queries.PACKING_TOKENIZER_FILE, queries.TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    *" \n\xa0\x1c\x85\u0338\u030c'sJΣİÀßí×<|>7.!",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def libraries():
    return {name: Tokenizer.from_file(tokenizer_path(name)) for name in TOKENIZER_FILES}


@pytest.fixture(scope="module")
def forgetful_encoders():
    return {
        name: Encoder(tokenizer_path(name), remembered_words=20)
        for name in TOKENIZER_FILES
    }


def encode_documents(tokenizers, texts):
    encode = tokenizers[TOKENIZER_FILES[0]].encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_reference_tokenizer(libraries, forgetful_encoders, texts):
    for name, encoder in forgetful_encoders.items():
        assert encoder.works_wordwise == (name == TOKENIZER_FILES[0])
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            libraries[name].encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="set TOKENIZER_DIR .* words.json"):
        tokenizer_path("words.json")


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40])
def test_differencing_matches_reference_karmarkar_karp(count):
    sizes = random.Random(count).sample(range(1, 10**9), 100)
    partitions = [[size] + [0] * (count - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )

    bins = difference([Piece(size, item) for item, size in enumerate(sizes)], count)

    assert [load for load, _ in bins] == sorted(partitions[0])
    assert all(load == sum(piece.size for piece in pieces) for load, pieces in bins)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60), st.sampled_from([0, 0.05, 0.5]))
def test_packs_each_token_exactly_once_with_bounded_bin_count(sizes, max_padding):
    bins = pack_bins(sizes, 32, max_padding)
    positions = [
        (p.item, p.skipped + offset)
        for pieces in bins
        for p in pieces
        for offset in range(p.size)
    ]
    assert sorted(positions) == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]
    assert all(0 < sum(piece.size for piece in pieces) <= 32 for pieces in bins)
    assert len(bins) <= ceil(sum(sizes) / (32 * (1 - max_padding)))


def test_adds_bins_before_splitting_items():
    assert [len(pieces) for pieces in pack_bins([6] * 5, 10, max_padding=0.4)] == [
        1
    ] * 5
    assert len(pack_bins([6] * 5, 10, max_padding=0)) == 3


def test_dirty_input_with_edge_cases_round_trips_through_sequences(spark, libraries):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n % 50, n % 90) for n in range(200))], -5
        )
    )
    encoder = Encoder(tokenizer_path(TOKENIZER_FILES[0]))
    config = PackingConfig(1, 96, pool_bytes=100_000)
    packed_df = pack_documents(make_dirty_documents(spark, texts), encoder, config)
    pieces = sorted(packed_df.collect(), key=lambda piece: (piece.doc_id, piece.start))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, config, 7).collect()
    }

    expected = encode_documents(libraries, texts)
    restored = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE)[
            piece.offset :
        ][: piece.length]
        assert (
            ids.tobytes() == piece.ids
            and piece.offset in sequences[piece.sequence_id].offsets
        )
        assert piece.start == len(restored[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        restored[piece.doc_id] += ids.tolist()
    assert restored == expected
    assert sum(row.n_tokens for row in sequences.values()) > 0.98 * 96 * len(sequences)
    repartitioned_result_df = pack_documents(
        documents(spark, texts).repartition(5), encoder, config
    )
    assert collect_sorted_rows(repartitioned_result_df) == sorted(pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, np.full(n, 9, TOKEN_ID_DTYPE).tobytes()) for n in (1, 3, 4, 6)]
    pieces_df = table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, PackingConfig(1, 6), 300), "n_tokens", "ids"
    )
    padded_ids = [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for _, ids in sequences]
    assert padded_ids == [[9], [9, 9, 9, 300, 300, 300], [9] * 4, [9] * 6]


def test_empty_input_returns_no_pieces(spark):
    encoder = Encoder(tokenizer_path(TOKENIZER_FILES[0]))
    assert (
        pack_documents(documents(spark, {}), encoder, PackingConfig(1)).collect() == []
    )


def test_sample_corpus_packs_with_little_padding_and_few_splits(
    spark, sample_dir, sample_texts, libraries
):
    expected = encode_documents(libraries, sample_texts)
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    sequence_lengths = defaultdict(int)
    positions_by_doc = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        assert (doc_tokens, offset) == (
            len(expected[doc_id]),
            sequence_lengths[sequence_id],
        )
        sequence_lengths[sequence_id] += length
        positions_by_doc[doc_id] += range(start, start + length)
    assert all(
        sorted(positions_by_doc[doc_id]) == list(range(len(ids)))
        for doc_id, ids in expected.items()
    )
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * (len(sequence_lengths) - 1)
    # Naive concatenation would split a document at nearly every sequence boundary.
    assert (
        len(pieces) - sum(ceil(len(ids) / 2048) for ids in expected.values())
        < len(sequence_lengths) / 3
    )
