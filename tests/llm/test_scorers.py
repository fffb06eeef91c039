"""Tests for behaviour shared by all row-wise scoring operators."""

import subprocess
import sys
from functools import partial

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tallyloom.llm import queries
from tallyloom.llm.encoding import Encoder, tokenizer_path
from tallyloom.llm.language_id import fit_language_filters, identify_languages
from tallyloom.llm.line_cleaning import clean_lines
from tallyloom.llm.minhash import SimilarityConfig, sketch
from tallyloom.llm.quality_classifier import (
    document_statistics,
    fit_quality_model,
    score_quality,
)
from tallyloom.llm.token_counts import compile_tokenizer, count_tokens
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_dirty_documents

WORKER_SCRIPT = """
import pickle, sys
sys.modules["tallyloom"] = None
functions, texts = pickle.load(sys.stdin.buffer)
print(len([function(texts) for function in functions]))
"""


@pytest.fixture(scope="module")
def models(spark):
    train_df = spark.sql(
        "SELECT 1L AS doc_id, 'Some text.' AS text, 'en' AS lang, 1 AS quality"
    )
    tokenizer = compile_tokenizer(tokenizer_path(queries.TOKENIZER_FILE))
    return (
        fit_quality_model(train_df, train_df),
        fit_language_filters(train_df),
        tokenizer,
    )


@pytest.fixture(params=["predicted", "lang_pred", "n_tokens", "n_words"])
def scorer(request, models):
    """Return a scoring function and the name of one of its output columns."""
    quality_model, filters, tokenizer = models
    scorers = {
        "predicted": partial(score_quality, model=quality_model),
        "lang_pred": partial(identify_languages, filters=filters),
        "n_tokens": partial(count_tokens, tokenizer=tokenizer),
        "n_words": clean_lines,
    }
    return scorers[request.param], request.param


def test_scores_dirty_input_row_wise_without_shuffle(spark, scorer):
    score_fn, column = scorer
    scored_df = score_fn(make_dirty_documents(spark, {1: "Some text."}))
    rows = collect_sorted_rows(scored_df, "text", "doc_id", column)
    assert [doc_id for _, doc_id, _ in rows] == [1, None, 1, 1]
    assert len({value for _, _, value in rows[1:]}) == 1
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("over_texts(") == 1


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, scorer):
    score_fn, column = scorer
    texts_df = spark.sql("VALUES (string(X'61FF2062')), ('a\ufffd b') AS docs(text)")
    assert len(set(collect_sorted_rows(score_fn(texts_df), column))) == 1


def test_pickled_batch_functions_run_without_importing_tallyloom(models):
    _, filters, tokenizer = models
    compute_signatures = partial(sketch, SimilarityConfig())
    encode = Encoder(tokenizer_path(queries.PACKING_TOKENIZER_FILE)).encode
    functions = [
        document_statistics,
        filters.hit_shares,
        tokenizer.count,
        compute_signatures,
        encode,
    ]
    payload = cloudpickle.dumps(
        (functions, pa.array(["Some text."], pa.large_string()))
    )
    result = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT], input=payload, capture_output=True
    )
    assert result.stdout.strip() == b"5", result.stderr.decode()
