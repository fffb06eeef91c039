"""Tests for Bloom filter pruning."""

import pytest

from tallyloom.operators.bloom import bloom_prefilter, split_by_bloom_filter


@pytest.mark.parametrize("expected_keys, most_strangers", [(10_000, 900), (1, 90_000)])
def test_no_false_negatives_regardless_of_key_estimate(
    spark, expected_keys, most_strangers
):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 10), "id", expected_keys
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 10_000 and false_positives <= most_strangers


def test_prefilter_avoids_shuffle_and_skips_oversized_filter(spark, capsys):
    df = spark.range(10)
    bloom_prefilter(df, spark.range(5), "id", 5).explain()
    probe_side_plan = capsys.readouterr().out.partition("BroadcastExchange")[0]
    assert "Range (0, 10" in probe_side_plan and "Exchange" not in probe_side_plan
    assert bloom_prefilter(df, spark.range(5), "id", 10**9) is df


@pytest.mark.parametrize(
    "expected_keys, least_spared", [(1_000, 8_800), (0, 0), (10**9, 0)]
)
def test_split_keeps_each_row_once_without_false_negatives(
    spark, expected_keys, least_spared
):
    df = spark.range(10_000).selectExpr("id AS number", "nullif(id, 1) AS id")
    candidate_df, pruned_df = split_by_bloom_filter(
        df, spark.range(0, 10_000, 10), "id", expected_keys
    )
    assert candidate_df.columns == pruned_df.columns == df.columns
    candidates, pruned = (
        [row.number for row in side.collect()] for side in (candidate_df, pruned_df)
    )
    assert sorted(candidates + pruned) == list(range(10_000))
    assert len(pruned) >= least_spared and all(number % 10 for number in pruned)


def test_empty_build_side_prunes_all_rows(spark):
    candidate_df, pruned_df = split_by_bloom_filter(
        spark.range(10), spark.range(0), "id", 0
    )
    assert (candidate_df.count(), pruned_df.count()) == (0, 10)
