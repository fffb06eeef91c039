"""A document quality classifier: boosted trees trained on text statistics of labelled documents."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from tallyloom.llm.arrays import to_list_array, get_string_buffers
from tallyloom.llm.batches import Columns, add_text_columns
from tallyloom.llm.boosting import BoostingConfig, TreeEnsemble, fit_boosted_trees
from tallyloom.llm.text_statistics import TextProfile, count_bytes, matches


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train a binary classifier that predicts ``labels.quality`` from a document's text.

    The model is fitted on at most ``max_rows`` labelled documents, sampled by a hash of their id.
    Only those ids are broadcast, and only their features are collected to the driver. Training is
    deterministic and independent of partitioning.

    Labels other than 0 and 1, null ids, and ids with no matching document are ignored. An id with
    both labels counts as 0, and duplicate rows count once. With no labels, every text scores 0.5.
    """
    labelled = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", pmod(xxhash64("doc_id"), lit(2**53)) / 2**53)
    )
    # Downsample first so the top-k step's input stays proportional to max_rows at any table size.
    downsampled = labelled.filter(
        col("draw") < (2 * max_rows + 100) / max(labelled.count(), 1)
    )
    train_labels = downsampled.orderBy("draw", "doc_id").limit(max_rows).drop("draw")

    texts = docs.select("doc_id", "text").join(broadcast(train_labels), "doc_id")
    examples = (
        add_text_columns(texts, _build_feature_column, "statistics array<double>")
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(examples), len(features) // max(len(examples), 1))
    return fit_boosted_trees(features, examples["label"].to_numpy(), config)


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``score``, the probability that a text has label 1, and the ``predicted`` label.

    ``predicted`` is 1 when ``score >= 0.5``. The score depends only on the text, which is never
    truncated. A null text is scored as an empty string. Each input row yields one output row, and
    existing columns with the same names are overwritten. Empty input returns no rows.
    """
    return add_text_columns(
        docs, partial(_score_texts, model), "score double, predicted int"
    )


def keep_quality_documents(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the rows that the model predicts as 1, with their columns unchanged."""
    nested_docs = docs.select("text", struct("*").alias("row"))
    return score_quality(nested_docs, model).filter("predicted = 1").select("row.*")


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model's features. None uses a word list, so they apply to any language."""
    profile = TextProfile(texts)
    terms = profile.words.terms
    line_has_words = profile.line_words > 0
    n_bytes = np.maximum(np.diff(get_string_buffers(texts)[1]), 1)
    n_words = np.maximum(profile.n_words, 1)
    n_lines = np.maximum(profile.over_lines(line_has_words), 1)
    n_chars = np.maximum(profile.over_lines(profile.line_chars), 1)
    repeated_unigram_words, repeated_bigram_words, repeated_trigram_words = (
        profile.repeated_words(3)
    )
    return {
        "symbols_per_word": profile.over_lines(profile.line_symbols) / n_words,
        "repeated_triples": repeated_trigram_words / n_words,
        "repeated_pairs": repeated_bigram_words / n_words,
        "repeated_words": repeated_unigram_words / n_words,
        "repeated_lines": profile.over_lines(profile.line_repeats) / n_lines,
        "repeated_chars": profile.over_lines(profile.line_repeats * profile.line_chars)
        / n_chars,
        "capitals": count_bytes(texts, string.ascii_uppercase.encode()) / n_bytes,
        "digits": count_bytes(texts, string.digits.encode()) / n_bytes,
        "punctuation": count_bytes(texts, string.punctuation.encode()) / n_bytes,
        "stops_per_word": count_bytes(texts, b".") / n_words,
        "commas_per_word": count_bytes(texts, b",;:") / n_words,
        "exclamations_per_word": count_bytes(texts, b"!?") / n_words,
        "words_with_a_letter": profile.over_words(matches(terms, r"\pL")) / n_words,
        "short_words": profile.over_words(profile.term_chars <= 3) / n_words,
        "long_words": profile.over_words(profile.term_chars >= 20) / n_words,
        "finished_lines": profile.over_lines(matches(profile.lines, r"[.!?。]\s*$"))
        / n_lines,
        "short_lines": profile.over_lines(line_has_words & (profile.line_words <= 5))
        / n_lines,
        "log_word_length": np.log(n_chars / n_words),
        "log_line_length": np.log(n_words / n_lines),
        "log_words": np.log1p(profile.n_words),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _build_feature_column(texts: pa.Array) -> Columns:
    features = _build_feature_matrix(texts)
    return {
        "statistics": to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
    }


def _score_texts(model: TreeEnsemble, texts: pa.Array) -> Columns:
    scores = model.probabilities(_build_feature_matrix(texts))
    return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
