"""Tests for ranked search, checked against brute-force scoring of every query-document pair."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.best_positions import ImpactOrderedIndex
from tallyloom.llm.lexical_search import build_term_index, rank_documents
from tallyloom.sources.tables import table_path
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
    make_dirty_documents,
)


def build_posting_lists(impacts):
    """Build posting lists from a term-document impact matrix, where -1 marks an absent term."""
    terms, docs = np.nonzero(impacts >= 0)
    return ImpactOrderedIndex(terms, docs, impacts[terms, docs])


@settings(max_examples=300, deadline=None)
@given(
    seed=st.integers(0, 10**6),
    query=st.lists(st.integers(0, 4), max_size=7),
    k=st.integers(1, 6),
    min_score=st.integers(1, 9),
)
def test_top_k_matches_brute_force_with_many_ties(seed, query, k, min_score):
    impacts = np.random.default_rng(seed).integers(-2, 4, (5, 40))
    scores = np.maximum(impacts, 0)[query].sum(axis=0)
    expected = sorted(
        (-score, doc_id) for doc_id, score in enumerate(scores) if score >= min_score
    )[:k]
    result = build_posting_lists(impacts).top(np.array(query, int), k, min_score)
    assert list(zip(-result.scores, result.docs)) == expected


def test_best_position_algorithm_stops_earlier_than_threshold_algorithm():
    # Each of 8 documents ranks first in one posting list and just below first in all the others.
    impacts = np.ones((8, 1000), int)
    impacts[:, :8] = 100 + 50 * np.eye(8)
    result = build_posting_lists(impacts).top(np.arange(8), k=3)
    last_read_threshold = impacts.max(axis=1).sum()
    assert result.scored == 8 and last_read_threshold > result.scores[-1]


def test_search_continues_when_threshold_equals_kth_score():
    # Document 0 ties with the others but comes last in both posting lists.
    impacts = np.array([[2, 4, -1, 2], [2, -1, 4, 2]])[:, ::-1]
    terms, docs = np.nonzero(impacts >= 0)
    result = ImpactOrderedIndex(terms, 3 - docs, impacts[terms, docs]).top(
        np.arange(2), k=1
    )
    assert result.docs.tolist() == [0]


def test_ranks_dirty_input_with_edge_cases_and_ties_across_shards_and_blocks(spark):
    texts = {n: generate_text(n % 40, 5 + n % 40) for n in range(-30, 90)} | dict(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    query_texts = {f"q{n}": generate_text(n, 6) for n in range(8)} | {
        "same": texts[7],
        "twice": "ba BA ki",
    }
    query_texts |= {f"odd{n}": text for n, text in enumerate(EDGE_CASE_TEXTS)} | {
        "foreign": "qqq"
    }
    query_rows = [
        *query_texts.items(),
        *query_texts.items(),
        ("same", None),
        (None, "ba"),
    ]

    ranked_df = rank_documents(
        build_term_index(make_dirty_documents(spark, texts), segment_bytes=1_000),
        add_conflicting_columns(
            table(spark, query_rows, "query_id string, text string")
        ),
        k=4,
        shard_segments=2,
        block_terms=50_000,
    )

    assert collect_sorted_rows(ranked_df) == brute_force.rankings(texts, query_texts, 4)


@pytest.mark.parametrize(
    "texts, asked", [({1: None, 2: "..."}, {1: "a"}), ({1: "a"}, {})]
)
def test_returns_empty_result_without_terms_or_queries(spark, texts, asked):
    index = build_term_index(documents(spark, texts))
    ranked_df = rank_documents(index, documents(spark, asked).toDF("query_id", "text"))
    assert (
        ranked_df.columns == ["query_id", "rank", "doc_id", "score"]
        and ranked_df.collect() == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    ranked_df = queries.ranked_documents(spark, sample_dir)
    assert ranked_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert assert_matches_sql(ranked_df, connection, queries.RANKED_DOCUMENTS_SQL)
