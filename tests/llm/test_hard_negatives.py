"""Tests for hard negative mining, checked against brute-force scoring of every anchor-row pair."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tallyloom.llm import hard_negatives, queries
from tallyloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tallyloom.llm.shared_lists import SCORE_LIMIT, ShardSearch, cluster_anchors
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import add_conflicting_columns, table

SCHEMA = "vec_id long, embedding array<double>, label string"


def build_search_and_expected(vectors, anchor_step, low=-SCORE_LIMIT, high=SCORE_LIMIT):
    """Return a ``ShardSearch`` and each anchor's brute-force top 3 neighbors, excluding itself."""
    ids = np.arange(len(vectors))
    rows = pa.table({"vec_id": ids, "label": ids * 0, "vector": vectors.tolist()})
    anchors = rows.take(ids[::anchor_step])
    bands = pa.array([[{"tag": 0, "low": low, "high": high}]] * len(anchors))
    search = ShardSearch(
        rows, cluster_anchors(anchors.append_column("bands", bands)), 3, True
    )

    expected = []
    for anchor in ids[::anchor_step]:
        scores = vectors @ vectors[anchor]
        candidates = ids[(ids != anchor) & (low <= scores) & (scores <= high)]
        neighbors = candidates[np.argsort(-scores[candidates], kind="stable")[:3]]
        expected += [(anchor, 0, neighbor, scores[neighbor]) for neighbor in neighbors]
    return search, expected


def collect_search_results(search):
    return [tuple(row.values()) for row in search.results().to_pylist()]


def test_search_terminates_early_and_stays_exact_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 32))[rng.integers(12, size=12_000)]
    vectors = (100 * centroids + rng.normal(0, 10, centroids.shape)).astype(np.int64)
    search, expected = build_search_and_expected(vectors, anchor_step=10)
    assert collect_search_results(search) == expected
    assert search.products < 0.2 * 1_200 * 12_000


@pytest.mark.parametrize("band", [(), (2, 5), (-4, -1), (0, 0), (3, 2)])
def test_search_handles_ties_zero_vectors_and_negative_scores(band):
    search, expected = build_search_and_expected(
        np.random.default_rng(1).integers(-2, 3, (900, 2)), 1, *band
    )
    assert collect_search_results(search) == expected


def test_scores_are_exact_beyond_float_precision_and_raise_on_int64_overflow():
    vectors = 2**29 + np.random.default_rng(2).integers(0, 9, (50, 4))
    search, expected = build_search_and_expected(vectors, anchor_step=5)
    assert collect_search_results(search) == expected
    with pytest.raises(ValueError, match="64-bit"):
        build_search_and_expected(vectors * 16, anchor_step=5)


def test_handles_edge_case_vectors_duplicates_and_label_skew_across_shards_and_blocks(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-6, 7, (300, 4)) / 512).tolist()
    rows = [
        (n - 20, vectors[n if n % 3 else 0], "aaabbc"[n % 7 % 6]) for n in range(300)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [0.01],
        [0.01] * 3_000,
        [1.0, None],
        [nan],
        [inf],
        [1.0, -inf],
    ]
    rows += [(1000 + 4 * n, vector, "b") for n, vector in enumerate(edge_cases)]
    rows += [
        (2000, vectors[1], None),
        (None, vectors[1], "a"),
        (2004, vectors[1], "alone"),
    ]
    embeddings_df = add_conflicting_columns(table(spark, rows * 2, SCHEMA))

    result_df = mine_hard_negatives(
        embeddings_df, expr("vec_id % 4 = 0"), task_values=1_500
    )

    assert collect_sorted_rows(result_df) == brute_force.hard_negatives(
        rows, anchor_step=4
    )


def test_pilot_score_threshold_prunes_hits_from_remaining_shards(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(3_000, 4)).tolist()
    rows = [(n, vector, "ab"[n % 7 % 2]) for n, vector in enumerate(vectors)]
    hit_dfs, original_hits = [], hard_negatives._hits

    def record_hits(*args):
        hit_dfs.append(original_hits(*args))
        return hit_dfs[-1]

    monkeypatch.setattr(hard_negatives, "_hits", record_hits)
    is_anchor = expr("vec_id % 100 = 0")
    result_df = mine_hard_negatives(
        table(spark, rows, SCHEMA), is_anchor, task_values=1_700
    )

    assert collect_sorted_rows(result_df) == brute_force.hard_negatives(
        rows, anchor_step=100
    )
    hits_from_6_pilot_shards, hits_from_30_other_shards = (
        df.count() for df in hit_dfs[-2:]
    )
    assert 0 < hits_from_30_other_shards / 30 < 0.4 * hits_from_6_pilot_shards / 6


def test_score_range_bounds_are_inclusive(spark):
    scores = {1: 200, 2: 191, 3: 190, 4: 100, 5: 99}
    rows = [
        (0, [1 / 256], "a"),
        *((n, [s / 256], "ab"[n > 1]) for n, s in scores.items()),
    ]
    result_df = mine_hard_negatives(table(spark, rows, SCHEMA), expr("vec_id = 0"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 3, 200, 190),
        (0, 1, 2, 4, 200, 100),
    ]


def test_empty_input_returns_no_triplets(spark):
    assert mine_hard_negatives(table(spark, [], SCHEMA), lit(True)).collect() == []


def test_rejects_invalid_config():
    for settings in ({"negatives": 0}, {"min_percent": 96}):
        with pytest.raises(ValueError):
            MiningConfig(**settings)


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir, sample_table):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in sample_table("embeddings")
    ]
    result_df = queries.hard_negatives(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]
    assert (
        collect_sorted_rows(result_df)
        == brute_force.hard_negatives(rows, anchor_step=50)
        != []
    )
