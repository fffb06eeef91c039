"""Tests that validate sketches and samples against exact results."""

from collections import Counter, defaultdict

import pytest

from tallyloom.analytics.sketches import (
    approx_allocation_quantiles,
    approx_state_coverage,
)
from tallyloom.quality.figures import audit_sample
from tallyloom.queries import summaries, table_checks
from tallyloom.schemas import COMPONENT_COLUMNS
from tallyloom.sources.tables import read_table
from tests.compare import assert_matches_sql, connect, collect_sorted_rows

LARGE_ROW_COUNT = 200_000


@pytest.fixture(scope="module")
def many_states(spark):
    """Return more distinct states than a sketch can hold, with amounts beyond double precision."""
    return spark.range(LARGE_ROW_COUNT, numPartitions=4).selectExpr(
        "'state ' || id AS state",
        "2021 AS year",
        "make_date(2021, 1 + id % 2, 1) AS disbursement_date",
        f"{2**62} + id AS total_gross_amount",
        *(f"{int(name == 'others_income')} AS {name}" for name in COMPONENT_COLUMNS),
    )


def test_coverage_is_exact_within_sketch_capacity(spark, data_dir):
    estimated_df = summaries.approx_state_coverage(spark, data_dir)
    assert_matches_sql(
        estimated_df, connect(data_dir), summaries.EXACT_STATE_COVERAGE_SQL
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates(
    many_states,
):
    estimates = dict(
        collect_sorted_rows(approx_state_coverage(many_states), "period", "states")
    )
    exact = {
        "2021-01": LARGE_ROW_COUNT / 2,
        "2021-02": LARGE_ROW_COUNT / 2,
        "2021": LARGE_ROW_COUNT,
        "all": LARGE_ROW_COUNT,
    }
    assert estimates == pytest.approx(exact, rel=0.03)
    duplicated_df = many_states.union(many_states).repartition(3)
    assert (
        dict(
            collect_sorted_rows(
                approx_state_coverage(duplicated_df), "period", "states"
            )
        )
        == estimates
    )


def assert_percentiles_within_tolerance(row, sorted_values):
    assert row.row_count == len(sorted_values)
    for percentile in (10, 50, 90, 99):
        tolerance = 0.005 * len(sorted_values) + 1
        target_rank = percentile / 100 * len(sorted_values)
        allowed = {
            v
            for rank, v in enumerate(sorted_values, start=1)
            if abs(rank - target_rank) <= tolerance
        }
        assert row[f"p{percentile}"] in allowed


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = connect(data_dir).sql(
        """SELECT year, coalesce(zone, 'Unassigned'), list_sort(list(total_gross_amount))
           FROM monthly_income LEFT JOIN beneficiaries USING (state) GROUP BY ALL"""
    )
    groups = {
        (year, zone): sorted_amounts for year, zone, sorted_amounts in exact.fetchall()
    }
    for row in summaries.approx_allocation_quantiles(spark, data_dir).collect():
        assert_percentiles_within_tolerance(row, groups.pop((row.year, row.zone)))
    assert not groups


def test_quantiles_of_large_amounts_are_actual_input_values(many_states, members):
    (row,) = approx_allocation_quantiles(many_states, members).collect()
    assert_percentiles_within_tolerance(row, range(2**62, 2**62 + LARGE_ROW_COUNT))


def load_items_by_month(data_dir):
    items = connect(data_dir).sql(
        """SELECT disbursement_date, state, source_file, sum(total_gross_amount)
           FROM monthly_income GROUP BY ALL"""
    )
    items_by_month = defaultdict(list)
    for day, *item in items.fetchall():
        items_by_month[day].append(tuple(item))
    return items_by_month


def test_sample_has_up_to_20_distinct_source_items_per_month(spark, data_dir):
    items_by_month = load_items_by_month(data_dir)
    sample = table_checks.audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row[0] for row in sample) == {
        day: min(20, len(v)) for day, v in items_by_month.items()
    }
    assert all(
        row[1:4] in items_by_month[row[0]] and row[4] == len(items_by_month[row[0]])
        for row in sample
    )


@pytest.mark.parametrize("sorted_by", [0, 2], ids=["state", "gross"])
def test_sample_is_unbiased_by_state_or_amount(spark, sample_dir, sorted_by):
    first_halves = {
        day: sorted(items, key=lambda item: item[sorted_by])[: len(items) // 2]
        for day, items in load_items_by_month(sample_dir).items()
    }
    sample = table_checks.audit_sample(spark, sample_dir).collect()
    assert (
        0.45
        < sum(row[1:4] in first_halves[row[0]] for row in sample) / len(sample)
        < 0.55
    )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    income_df = read_table(spark, sample_dir, "monthly_income")
    sample = collect_sorted_rows(audit_sample(income_df))
    assert (
        collect_sorted_rows(
            audit_sample(income_df.repartition(5, "total_gross_amount"))
        )
        == sample
    )
    assert collect_sorted_rows(audit_sample(income_df, seed=1)) != sample
