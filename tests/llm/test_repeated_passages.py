"""Tests for repeated-passage removal, checked against a brute-force count of all sliding windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.burrows_wheeler import (
    SEPARATOR,
    compute_lcp_array,
    build_suffix_array,
)
from tallyloom.llm.repeated_passages import remove_repeated_passages
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    make_dirty_documents,
)


@settings(max_examples=300, deadline=None)
@given(
    unit=st.lists(st.sampled_from([0, 1, 255, SEPARATOR]), min_size=1, max_size=30),
    copies=st.integers(1, 4),
    tail=st.lists(st.integers(0, 2), max_size=3),
    threshold=st.integers(1, 40),
)
def test_lcp_array_matches_brute_force(unit, copies, tail, threshold):
    text = np.array(unit * copies + tail, np.int16)
    suffix_array = build_suffix_array(text, threshold)
    prefixes = [
        text.take(range(start, start + threshold), mode="wrap").tolist()
        for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(text[suffix_array - 1], threshold).tolist() == [
        0,
        *expected_lcp,
    ]


def test_handles_dirty_input_with_edge_cases_and_boundary_conditions(spark):
    passage = generate_text(1, 200)[:400]
    other_passage = generate_text(2, 200)[:400]
    boundary_texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{other_passage[:399]}6",
        f"7{other_passage[:399]}8",
        other_passage[:200],
        other_passage[200:],
        other_passage,
        "y" * 400,
        "z" * 401,
        "é" + generate_text(3, 100) + "é",
        "ũ" + generate_text(3, 100) + "è",
        EDGE_CASE_TEXTS[-1][32_000:70_000],
    ]
    texts = dict(enumerate([*boundary_texts, *EDGE_CASE_TEXTS]))
    actual = collect_sorted_rows(
        remove_repeated_passages(make_dirty_documents(spark, texts))
    )
    assert actual == brute_force.without_repeats(texts, 400)
    assert [len(spans) for _, _, spans, _ in actual[:9]] == [1, 1, 0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize("width, anchor_load", [(1, 9), (12, 50), (12, 1 << 16)])
def test_small_alphabet_with_dense_repeats_matches_brute_force(
    spark, width, anchor_load
):
    rng = random.Random(width)
    texts = {
        n: "".join(rng.choices("ab", k=rng.randint(0, 60))) for n in range(-20, 40)
    }
    result_df = remove_repeated_passages(
        documents(spark, texts | {99: "c"}), width, anchor_load
    )
    assert collect_sorted_rows(result_df) == brute_force.without_repeats(
        texts | {99: "c"}, width
    )


def test_splits_skewed_passage_without_losing_matches(spark):
    passage = generate_text(1, 55)
    base_text = generate_text(2, 200)
    texts = {
        n: f"{generate_text(n % 290, 20)} {passage} {generate_text(-n, 20)}"
        for n in range(300)
    }
    texts |= {n: make_near_duplicate(base_text, n, 3) for n in range(300, 500)}
    result_df = remove_repeated_passages(documents(spark, texts), anchor_load=3_000)
    assert collect_sorted_rows(result_df) == brute_force.without_repeats(texts, 400)


def expected_spans_with_word_counts(texts, width):
    return [
        [
            (start, end, len(texts[doc_id].encode()[start:end].split()))
            for start, end in spans
        ]
        for doc_id, _, spans, _ in brute_force.without_repeats(texts, width)
    ]


@pytest.mark.parametrize("anchor_load", [200, 1 << 16])
def test_reports_short_repeats_without_affecting_removal(spark, anchor_load):
    rng = random.Random(0)
    base_text = generate_text(1, 30)
    texts = {n: "".join(rng.choices("abc", k=rng.randint(0, 50))) for n in range(80)}
    texts |= {
        n: make_near_duplicate(base_text, n, 9)[: n % 170] for n in range(100, 300)
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:-2], 300))
    result_df = remove_repeated_passages(
        make_dirty_documents(spark, texts), 30, anchor_load, short_bytes=8
    )
    expected = zip(
        brute_force.without_repeats(texts, 30),
        expected_spans_with_word_counts(texts, 8),
    )
    assert collect_sorted_rows(result_df) == [
        (*removal_row, short_spans) for removal_row, short_spans in expected
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    actual = collect_sorted_rows(queries.repeated_passages(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.digest(kept_bytes),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force.without_repeats(
            sample_texts, 400
        )
    ]
    word_counts = [
        sum(n for *_, n in spans if n > 50)
        for spans in expected_spans_with_word_counts(sample_texts, 200)
    ]
    assert [row[5:] for row in actual] == [(count, count > 0) for count in word_counts]
    assert any(
        n_removed == 0 < n_repeated_words
        for _, _, n_removed, _, _, n_repeated_words, _ in actual
    )
