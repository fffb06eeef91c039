"""Test that skew-aware operators split hot keys across tasks without changing the results."""

from random import Random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyloom.operators.conform import extract_sheet_lines, sort_fact
from tallyloom.operators.ranking import add_ranks
from tallyloom.operators.skew import join_group_totals, skew_join
from tallyloom.sources.tables import ROW_INDEX_COLUMN
from tallyloom.workspace import materialize
from tests.builders import make_df
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def amounts(spark):
    """Return amounts of which a third are tied and some differ only beyond double precision."""
    rng = Random(1)
    values = [0] * 400 + [rng.randint(-50, 500) for _ in range(600)]
    values += [2**62 + rng.randrange(40) for _ in range(200)]
    rows = [(i, rng.choice("aab"), value) for i, value in enumerate(values)]
    return make_df(spark, rows, "id int, part string, amount bigint")


@pytest.mark.parametrize("within", [[], ["part"]])
def test_add_ranks_matches_window_rank(amounts, within):
    window = f"{'PARTITION BY part' if within else ''} ORDER BY amount DESC"
    expected_df = amounts.selectExpr("id", f"rank() OVER ({window})")
    ranked_df = add_ranks(amounts, {"place": "amount"}, "id", within)
    assert collect_sorted_rows(ranked_df, "id", "place") == collect_sorted_rows(
        expected_df
    )


def test_salted_totals_match_window_totals(amounts):
    expected_df = amounts.selectExpr(
        "id", "count(*) OVER (PARTITION BY part, amount) AS size"
    )
    joined_df = join_group_totals(
        amounts, ["part", "amount"], "id", expr("count(*) AS size"), having="size > 1"
    )
    assert collect_sorted_rows(joined_df, "id", "size") == collect_sorted_rows(
        expected_df.filter("size > 1")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 1, id) AS key", "id"
    )
    lookup_df = (
        spark.range(10).groupBy(expr("id % 5 AS key")).agg(expr("sum(id) AS weight"))
    )
    totals_df = (
        skew_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(expr("max(id * weight)"))
    )
    assert collect_sorted_rows(totals_df) == [(0, 0), (1, 49_999 * 7)]
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_sort_distributes_exact_duplicates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(20_000, numPartitions=1).selectExpr(
        "2020 AS year", "1 AS month_number", "'FCT' AS state"
    )
    assert (
        max_partition_fraction(
            sort_fact(materialize(duplicates_df, "copies"), ROW_INDEX_COLUMN)
        )
        < 0.25
    )


def test_extract_sheet_lines_distributes_large_sheet_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sheet_rows_df = spark.range(400_000, numPartitions=1).selectExpr(
        "'consolidated.xlsx' AS source_path",
        "TIMESTAMP_NTZ'2020-02-01' AS modified_at",
        "0 AS sheet_index",
        "'Income' AS sheet_name",
        "int(id) AS row_index",
        "array(if(id = 0, 'Beneficiaries', 'FCT')) AS cells",
    )
    assert (
        max_partition_fraction(
            extract_sheet_lines(materialize(sheet_rows_df, "huge-sheet"))
        )
        < 0.3
    )
