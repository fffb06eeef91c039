"""Tests for line-cleaning rules and the text statistics computed before cleaning."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import queries
from tallyloom.llm.line_cleaning import LineRules, clean_lines
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RULE_COUNT_COLUMNS = (
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
)


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é#", " ", " ", "\n", "\t", "\r", "\xa0", "<|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *random_texts]))
    expected = [
        (doc_id, *brute_force.compute_text_counts(text))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            clean_lines(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_removes_navigation_boilerplate_and_spam_lines(spark):
    first = generate_text(1, 60).replace("\n", " ")
    second = generate_text(2, 60).replace("\n", " ")
    lines = [
        "Home | World news | Sport | Contact",
        "« Previous",
        "This site uses cookies.",
        first,
        "",
        "cheap watches best price buy now",
        "WIN!!! BIG$$$ NOW!!!",
        "Help!",
        "今日は晴れです。明日も",
        second,
        "Help!",
        "© 2024 Nobody. All rights reserved.",
    ]
    cleaned_df = clean_lines(documents(spark, {1: "\n".join(lines)}))
    expected_text = "\n".join([first, "", "Help!", "今日は晴れです。明日も", second])
    assert collect_sorted_rows(
        cleaned_df, *RULE_COUNT_COLUMNS, "kept", "cleaned_text"
    ) == [(2, 3, 2, True, expected_text)]


def test_removes_footers_in_any_language_but_keeps_lines_of_duplicate_documents(spark):
    boilerplate = [
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ]
    bodies = {n: generate_text(n, 60).replace("\n", " ") for n in range(10)}
    footers = {
        n: f"Wszelkie prawa zastrzeżone {2000 + n}.\n{boilerplate[n % 3]}"
        for n in bodies
    }
    texts = {n: f"{bodies[n]}\n{footers[n]}" for n in bodies}
    duplicates = dict.fromkeys(range(10, 40), f"{bodies[0]}\nIt ends well.")
    cleaned_df = clean_lines(documents(spark, texts | duplicates))
    assert (
        dict(collect_sorted_rows(cleaned_df, "doc_id", "cleaned_text"))
        == bodies | duplicates
    )


@pytest.mark.parametrize("max_broadcast_lines", [1_000, 0], ids=["broadcast", "joined"])
def test_kept_flag_and_cleaned_text_match_brute_force(spark, max_broadcast_lines):
    rng = random.Random(2)
    common_lines = [
        "Weiter »",
        "a | b | c.",
        "Aviso legal.",
        "wow!!! $$$!",
        "no end",
        "so:",
        "",
        " \r",
    ]

    def generate_line():
        sentence = generate_text(
            rng.randrange(30), rng.choice([3, 20, 21, 40])
        ).replace("\n", " ")
        variants = [
            sentence,
            sentence,
            f" {sentence.upper()}\t",
            f"Page {rng.randrange(99)}.",
        ]
        return rng.choice([*variants, rng.choice(common_lines)])

    texts = {
        n: "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for n in range(300)
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    docs_df = add_conflicting_columns(documents(spark, texts)).withColumn(
        "recurring_lines", lit("mine")
    )
    cleaned_df = clean_lines(docs_df, max_broadcast_lines=max_broadcast_lines)
    actual = collect_sorted_rows(
        cleaned_df.filter("recurring_lines = 'mine'"), "doc_id", "kept", "cleaned_text"
    )
    assert actual == brute_force.cleaned_lines(texts, LineRules())
    assert 50 < sum(kept for _, kept, _ in actual) < 250


def test_removed_fraction_limit_is_inclusive(spark):
    texts = {1: "abc.\nwxyz", 2: "abc.\nvwxyz", 3: None}
    cleaned_df = clean_lines(documents(spark, texts), LineRules(min_words=1))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "lost_share", "kept", "cleaned_text"
    ) == [
        (1, 0.5, True, "abc."),
        (2, 5 / 9, False, "abc."),
        (3, 0.0, False, ""),
    ]


def test_sample_corpus_matches_brute_force_and_labels(
    spark, sample_dir, sample_texts, sample_table
):
    rows_by_id = {
        row.doc_id: row for row in queries.line_quality(spark, sample_dir).collect()
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: brute_force.compute_text_counts(text)
        for doc_id, text in sample_texts.items()
    }
    for label in sample_table("labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
