"""Tests for language identification on synthetic languages and the sample corpus."""

import string
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.language_id import fit_language_filters, identify_languages
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_text,
    table,
)

# Use more than 8 languages so that the per-language bits do not fit in a single byte.
SYLLABLES = {f"l{c}": f"{c}a {c}o{c} e{c}i" for c in "bcdfghjklm"} | {
    "ja": "日本 語 です の"
}
PREDICTION_COLUMNS = ("lang_pred", "score")


def make_labelled_df(spark, rows):
    return add_conflicting_columns(table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(2)
    ]
    return fit_language_filters(
        make_labelled_df(spark, [*rows, (None, "zzz zzz"), ("lb", None)])
    )


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    rows = [
        (lang, generate_text(9, 15, syllables).upper())
        for lang, syllables in SYLLABLES.items()
    ]
    actual = collect_sorted_rows(
        identify_languages(make_labelled_df(spark, rows), filters),
        "lang",
        *PREDICTION_COLUMNS,
    )
    assert all(
        lang == predicted and 0.7 < score <= 1 for lang, predicted, score in actual
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15 😀 \u0301"]))
    actual = collect_sorted_rows(
        identify_languages(documents(spark, texts), filters),
        "text",
        *PREDICTION_COLUMNS,
    )
    for text, predicted, score in actual:
        if any(map(str.isalpha, text or "")):
            assert predicted in SYLLABLES and 0 <= score <= 1
        else:
            assert (predicted, score) == ("und", 0)


def test_scores_are_independent_of_batching(filters, monkeypatch):
    texts = ["ba", "", " coc. ", "日本", "a", "edi da"]
    unbatched_scores = [filters.hit_shares(pa.array([text]))[0] for text in texts]
    assert np.array_equal(filters.hit_shares(pa.array(texts)), unbatched_scores)
    monkeypatch.setattr("tallyloom.llm.language_id._NGRAMS_AT_ONCE", 3)
    assert np.array_equal(filters.hit_shares(pa.array(texts)), unbatched_scores)


def test_hit_rates_are_corrected_for_false_positives(spark):
    random_text = generate_text(1, 9000, " ".join(string.ascii_lowercase))
    loaded_filters = fit_language_filters(make_labelled_df(spark, [("x", random_text)]))
    cjk_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 50_000))
    )
    assert loaded_filters.false_positive_rates[0] > 0.004
    assert (
        loaded_filters.hit_shares(pa.array([cjk_text]))[0, 0]
        < loaded_filters.false_positive_rates[0] / 5
    )


def test_tie_break_prefers_language_with_more_training_text(spark):
    tied_df = make_labelled_df(spark, [("a", "same"), ("b", "same"), ("b", "same")])
    result_df = identify_languages(tied_df, fit_language_filters(tied_df))
    assert set(collect_sorted_rows(result_df, "lang_pred", "score")) == {("b", 1.0)}


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = fit_language_filters(make_labelled_df(spark, []))
    result_df = identify_languages(documents(spark, {1: "word"}), empty_filters)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_hit_rates_match_exact_ngram_sets(spark, sample_table):
    rows = [(row["lang"], row["text"]) for row in sample_table("documents")[:100]]
    filters = fit_language_filters(make_labelled_df(spark, rows[:60]))
    ngrams_by_language = brute_force.find_typical_ngrams(rows[:60])
    texts = [text for _, text in rows[60:] if len(text) > 500]
    exact_rates = [
        [
            np.mean([ngram in ngrams_by_language[language] for ngram in ngrams])
            for language in filters.languages
        ]
        for ngrams in map(brute_force.ngrams, texts)
    ]
    uncorrected_filters = replace(
        filters, false_positive_rates=np.zeros(len(ngrams_by_language))
    )
    assert np.all(uncorrected_filters.hit_shares(pa.array(texts)) >= exact_rates)
    assert np.allclose(filters.hit_shares(pa.array(texts)), exact_rates, atol=0.03)


def test_learns_rare_ngrams_across_many_languages(spark):
    rows = [(f"l{n}", chr(0x4E00 + n) * 3) for n in range(600)]
    train_df = make_labelled_df(spark, [*rows, ("l0", EDGE_CASE_TEXTS[-1])])
    result_df = identify_languages(
        make_labelled_df(spark, rows), fit_language_filters(train_df)
    )
    assert collect_sorted_rows(result_df, "lang", *PREDICTION_COLUMNS) == sorted(
        (lang, lang, 1.0) for lang, _ in rows
    )


def test_filter_respects_max_bytes_without_false_negatives(spark):
    random_text = generate_text(1, 900, " ".join(string.ascii_lowercase))
    capped_filters = fit_language_filters(
        make_labelled_df(spark, [("x", random_text)]), max_bytes=5_000
    )
    assert (
        capped_filters.planes.nbytes <= 5_000
        and capped_filters.false_positive_rates[0] > 0.3
    )
    assert capped_filters.hit_shares(pa.array([random_text]))[0, 0] == 1


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_table):
    true_langs = {row["doc_id"]: row["lang"] for row in sample_table("documents")}
    held_out_rows = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in true_langs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out_rows])
        > 0.97
    )
