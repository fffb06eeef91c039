"""Tests for positional index phrase search and the benchmark decontamination built on it."""

import random

import pytest

from tallyloom.llm import queries
from tallyloom.llm.decontamination import drop_contaminated, find_contamination
from tallyloom.llm.positional_index import build_index, find_phrases
from tallyloom.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
    make_dirty_documents,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def materialize_index(docs_df, segment_bytes=2_000):
    return materialize(build_index(docs_df, segment_bytes), "index")


def benchmark(spark, items):
    return add_conflicting_columns(table(spark, items, "item_id long, text string"))


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_match_brute_force(spark, slop):
    rng = random.Random(slop)
    tokens_by_doc = {
        n: rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 60))
        for n in range(80)
    }
    phrases = [
        (f"p{n:02d}", rng.choices("abcdef", k=rng.randint(1, 6))) for n in range(60)
    ]
    index_df = materialize_index(
        documents(spark, {n: " ".join(tokens) for n, tokens in tokens_by_doc.items()}),
        500,
    )
    phrases_df = table(
        spark, [*phrases, ("none", [])], "phrase_id string, words array<string>"
    )

    assert collect_sorted_rows(
        find_phrases(index_df, phrases_df, slop, block_phrases=25)
    ) == [
        (doc_id, phrase_id, spans)
        for doc_id, tokens in tokens_by_doc.items()
        for phrase_id, phrase in phrases
        if (spans := brute_force.find_phrase_spans(tokens, phrase, slop))
    ]


def test_contamination_matches_brute_force_on_edge_cases_and_dirty_rows(spark):
    passage = brute_force.terms(generate_text(1, 30))
    items = [
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (9, " ".join(passage[5:15])),
        (2, "Straße İ"),
        (3, "äöü"),
        (4, "?!"),
        (5, None),
        (6, EDGE_CASE_TEXTS[-1][-200:]),
        (None, "one"),
    ]
    boundary_texts = [
        "-".join(passage).upper(),
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        " ".join([*passage[:10], "gap", *passage[:12]]),
    ]
    texts = dict(enumerate([*boundary_texts, *EDGE_CASE_TEXTS]))

    report_df = find_contamination(
        materialize_index(make_dirty_documents(spark, texts)), benchmark(spark, items)
    )

    actual = collect_sorted_rows(report_df, *REPORT_COLUMNS)
    assert actual == brute_force.compute_contamination(texts, items)
    assert [row[2:] for row in actual[:4]] == [
        (30, ["10", "9"]),
        (0, []),
        (0, []),
        (22, ["10"]),
    ]


def test_handles_empty_benchmark_and_corpus_without_words(spark):
    index_df = materialize_index(documents(spark, {1: None, 2: "..."}))
    for items in ([], [(1, "word")]):
        report_df = find_contamination(index_df, benchmark(spark, items))
        assert collect_sorted_rows(report_df, *REPORT_COLUMNS) == [
            (1, 0, 0, []),
            (2, 0, 0, []),
        ]


def test_drops_only_contaminated_documents(spark):
    docs_df = make_dirty_documents(
        spark,
        {
            1: generate_text(1, 40),
            2: f"{generate_text(2, 9)} {generate_text(3, 12)}",
            3: None,
        },
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, generate_text(3, 12))]))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (3,)]


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(
    spark, sample_dir, sample_texts, sample_table
):
    items = [(item["item_id"], item["text"]) for item in sample_table("benchmark")]
    actual = collect_sorted_rows(queries.benchmark_overlap(spark, sample_dir))
    assert actual == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.digest(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.compute_contamination(
            sample_texts, items
        )
    ]
    assert any(contaminated for *_, contaminated in actual)
