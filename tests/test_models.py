"""Test fitted models against NumPy reference implementations, known results and held-out data."""

from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest

from tallyloom.models.clusters import SHARE_COLUMNS, revenue_mix_clusters
from tallyloom.models.forecast import (
    HELD_OUT_MONTHS,
    forecast_allocations,
    forecast_errors,
)
from tallyloom.models.formula import fit_sharing_formula
from tallyloom.models.imputation import impute_missing_cells
from tallyloom.queries import models
from tallyloom.queries.fragments import CELLS_SQL
from tallyloom.schemas import COMPONENT_COLUMNS
from tallyloom.sources.tables import read_table
from tests.builders import make_df, make_income_row, make_beneficiary, month
from tests.compare import connect, collect_sorted_rows


def load_gross_by_state_month(data_dir):
    rows = connect(data_dir).sql(CELLS_SQL).fetchall()
    return {(state, day): int(gross) for state, day, gross in rows}


def make_income_df(spark, cells):
    rows = [make_income_row(*cell, gross) for cell, gross in cells.items()]
    return make_df(spark, rows, "monthly_income")


def collect_estimates(imputed_df):
    return {
        (row.state, row.disbursement_date): row.estimate for row in imputed_df.collect()
    }


def iterative_proportional_fit(cells):
    """Estimate a connected table's missing cells by alternately fitting row and column totals."""
    observed = {cell: gross for cell, gross in cells.items() if gross > 0}
    states, days = (sorted(set(keys)) for keys in zip(*observed))
    grid = np.array(
        [[observed.get((state, day), 0) for day in days] for state in states], float
    )
    month_factors = np.ones(len(days))
    for _ in range(20_000):
        state_factors = grid.sum(axis=1) / ((grid > 0) @ month_factors)
        month_factors = grid.sum(axis=0) / (state_factors @ (grid > 0))
    return {
        (states[s], days[m]): state_factors[s] * month_factors[m]
        for s, m in np.argwhere(grid == 0)
    }


def test_imputation_matches_iterative_proportional_fit(spark, data_dir):
    expected = iterative_proportional_fit(load_gross_by_state_month(data_dir))
    estimates = collect_estimates(models.impute_missing_cells(spark, data_dir))
    assert estimates == pytest.approx(expected, rel=1e-6, abs=0)


def test_imputation_handles_sparse_table_with_poor_model_fit(spark):
    rng = np.random.default_rng(2)
    cells = {
        (f"state {i}", month(int(offset))): int(10 ** rng.uniform(1, 4))
        for i in range(30)
        for offset in rng.choice(8, 3, replace=False)
    }
    estimates = collect_estimates(impute_missing_cells(make_income_df(spark, cells)))
    assert estimates == pytest.approx(iterative_proportional_fit(cells), rel=1e-5)


def test_imputation_stays_within_connected_components_at_any_scale(spark):
    chain = {
        ("a", 0): 1,
        ("a", 1): 2,
        ("b", 1): 10**15,
        ("b", 2): 3 * 10**15,
        ("b", 0): 0,
    }
    disconnected = {("c", 7): 5, ("c", 8): 10, ("d", 8): 4, ("never paid", 1): -3}
    cells = {
        (state, month(offset)): gross
        for (state, offset), gross in (chain | disconnected).items()
    }
    imputed_df = impute_missing_cells(make_income_df(spark, cells))
    expected = {("a", month(2)): 6, ("b", month(0)): 5e14, ("d", month(7)): 2}
    assert collect_estimates(imputed_df) == pytest.approx(expected)
    assert collect_sorted_rows(imputed_df, "state", "observed_months") == [
        ("a", 2),
        ("b", 2),
        ("d", 1),
    ]


def test_forecast_returns_expected_rows_baselines_and_actuals(spark, data_dir):
    cells = load_gross_by_state_month(data_dir)
    history = defaultdict(list)
    for (state, day), gross in sorted(cells.items()):
        if day < HELD_OUT_MONTHS.first:
            history[state].append(gross)
    rows = models.forecast_allocations(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (s, month(m)) for s in history for m in range(49, 55)
    ]
    for row in rows:
        assert 0 <= row.forecast < float("inf")
        assert row.baseline == pytest.approx(mean(history[row.state][-12:]))
        assert row.actual == cells.get(row[:2])


def test_forecast_beats_baseline_on_held_out_months(spark, sample_dir):
    forecasts_df = models.forecast_allocations(spark, sample_dir)
    paid_rows = forecasts_df.filter("actual > 0").collect()
    errors = [
        median(abs(row[column] / int(row.actual) - 1) for row in paid_rows)
        for column in ("forecast", "baseline")
    ]
    assert errors[0] < min(0.1, 0.8 * errors[1])
    for errors_df in (
        spark.table("forecast_errors"),
        models.forecast_errors(spark, sample_dir),
    ):
        assert list(errors_df.first()) == pytest.approx(
            [len(paid_rows), *errors], rel=1e-12
        )


def test_forecast_error_is_exact_median_over_paid_months(spark):
    rows = [(9.0, 8.0, 8), (6.0, 8.0, 8), (12.0, 8.0, 8), (80.0, 4.0, 8)]
    rows += [(1.0, 1.0, 0), (1.0, 1.0, None)]
    forecasts_df = make_df(
        spark, rows, "forecast double, baseline double, actual bigint"
    )
    assert collect_sorted_rows(
        forecast_errors(forecasts_df.selectExpr("*", "'a' AS state"))
    ) == [(4, 0.375, 0.0)]


def test_held_out_months_do_not_leak_into_forecast(spark, sample_dir):
    income_df = read_table(spark, sample_dir, "monthly_income")
    train_df = income_df.filter(
        f"disbursement_date < '{HELD_OUT_MONTHS.first}'"
    ).repartition(3)
    with_holdout_df, without_holdout_df = (
        forecast_allocations(df).drop("actual") for df in (income_df, train_df)
    )
    assert collect_sorted_rows(with_holdout_df) == collect_sorted_rows(
        without_holdout_df
    )


def test_forecast_extrapolates_steady_growth_despite_unit_error(spark):
    levels = {"a": 1e9, "b": 2e9, "c": 3e9}
    cells = {
        (s, month(m)): int(level * 1.02**m)
        for s, level in levels.items()
        for m in range(55)
    }
    cells["a", month(48)] *= 1000
    for row in forecast_allocations(make_income_df(spark, cells)).collect():
        assert row.forecast == pytest.approx(int(row.actual), rel=0.01)


def best_kmeans_cost(points, k):
    """Return the lowest within-cluster sum of squares over many random k-means restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_near_optimal_clusters(clustered_df):
    data = np.array(collect_sorted_rows(clustered_df, *SHARE_COLUMNS, "cluster"))
    points = data[:, :-1]
    labels = data[:, -1].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    assert points.sum(axis=1) == pytest.approx(1)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[range(len(labels)), labels].sum() <= 1.05 * best_kmeans_cost(
        points, 4
    )


def test_clusters_are_converged_and_near_optimal(spark, data_dir):
    assert_near_optimal_clusters(models.revenue_mix_clusters(spark, data_dir))


def test_clustering_finds_rare_revenue_mix_regardless_of_row_order(spark):
    rng = np.random.default_rng(4)
    cluster_specs = [(0, 2000), (1, 1500), (2, 1500), (3, 3)]
    amounts = np.vstack(
        [10_000 * np.eye(6)[k] + rng.integers(0, 50, (n, 6)) for k, n in cluster_specs]
    )
    rows = [
        make_income_row(
            f"state {i}",
            month(0),
            0,
            **dict(zip(COMPONENT_COLUMNS, map(int, components))),
        )
        for i, components in enumerate(amounts)
    ]
    clustered_df = revenue_mix_clusters(make_df(spark, rows, "monthly_income"))
    sizes_df = clustered_df.groupBy("cluster").count()
    assert collect_sorted_rows(sizes_df, "count") == [(3,), (1500,), (1500,), (2000,)]
    reordered_df = make_df(spark, rows[::-1], "monthly_income").repartition(3)
    assert collect_sorted_rows(
        revenue_mix_clusters(reordered_df)
    ) == collect_sorted_rows(clustered_df)


def test_clustering_of_overlapping_mixes_is_near_optimal_regardless_of_partitioning(
    spark,
):
    amounts = 10**6 * np.random.default_rng(5).dirichlet([6, 0.3, 1, 1, 3, 0.5], 4_000)
    rows = [
        make_income_row(
            f"state {i}",
            month(0),
            0,
            **dict(zip(COMPONENT_COLUMNS, map(int, components))),
        )
        for i, components in enumerate(amounts)
    ]
    income_df = make_df(spark, rows, "monthly_income")
    clustered_df = revenue_mix_clusters(income_df.coalesce(1), starts=6)
    assert_near_optimal_clusters(clustered_df)
    assert collect_sorted_rows(
        revenue_mix_clusters(income_df.repartition(7), starts=6)
    ) == collect_sorted_rows(clustered_df)
    with pytest.raises(RuntimeError, match="did not settle"):
        revenue_mix_clusters(income_df, max_passes=2)


def test_fewer_distinct_mixes_yield_fewer_clusters(spark):
    rows = [
        make_income_row(state, month(0), gross)
        for state, gross in [("a", 1), ("b", 70), ("z", 0)]
    ]
    rows.append(make_income_row("c", month(0), 5, oil_derivation=5))
    clustered_df = revenue_mix_clusters(make_df(spark, rows, "monthly_income"))
    clusters = dict(collect_sorted_rows(clustered_df, "state", "cluster"))
    assert clusters in ({"a": 0, "b": 0, "c": 1}, {"a": 1, "b": 1, "c": 0})


def fit_least_squares(design_matrix, payments):
    """Return the coefficients and R-squared, or all NaN if the design matrix is rank-deficient."""
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, payments)
    if rank < len(coefficients):
        return [np.nan] * 5
    return [
        *coefficients,
        1 - (payments - design_matrix @ coefficients).var() / payments.var(),
    ]


def test_formula_matches_least_squares(spark, data_dir):
    observations = connect(data_dir).sql(
        """SELECT year, revenue_type, 1, population, land_area_km2, listed.lg_count, avg(amount)
           FROM (FROM monthly_income
                 UNPIVOT (amount FOR revenue_type IN (statutory_allocation, gross_vat_allocation)))
           JOIN beneficiaries listed USING (state)
           WHERE amount > 0 AND zone IS NOT NULL AND population IS NOT NULL
             AND isfinite(land_area_km2)
           GROUP BY year, revenue_type, state, population, land_area_km2, listed.lg_count"""
    )
    groups = defaultdict(list)
    for row in observations.fetchall():
        groups[row[:2]].append(row[2:])
    for fit in models.fit_sharing_formula(spark, data_dir).collect():
        data = np.array(groups.pop(fit[:2]), float)
        expected = [len(data), *fit_least_squares(data[:, :-1], data[:, -1])]
        np.testing.assert_allclose(np.array(fit[2:], float), expected, rtol=1e-7)
    assert not groups


@pytest.mark.parametrize(
    "areas, payment, expected",
    [
        ([5, 3, 9, 1, 4], lambda population: 100 + 2 * population, [100, 2, 0, 0, 1]),
        ([5, 3, 9, 1, 4], lambda population: 100, [100, 0, 0, 0, None]),
        ([5, 3, 9], lambda population: 100 + population, [None] * 5),
        ([0.1] * 5, lambda population: 100 + population, [None] * 5),
        (
            [0.3 * i * i + 7 * i for i in range(5)],
            lambda population: 100 + population,
            [None] * 5,
        ),
    ],
    ids=["exact", "constant payments", "too few states", "constant area", "collinear"],
)
def test_formula_handles_degenerate_cases(spark, areas, payment, expected):
    beneficiaries = [
        make_beneficiary(
            str(i), population=i * i, land_area_km2=float(area), lg_count=i
        )
        for i, area in enumerate(areas)
    ]
    cells = {
        (row["state"], month(0)): payment(row["population"]) for row in beneficiaries
    }
    (fit,) = fit_sharing_formula(
        make_income_df(spark, cells), make_df(spark, beneficiaries, "beneficiaries")
    ).collect()
    assert list(fit[3:]) == pytest.approx(expected, abs=1e-9)
