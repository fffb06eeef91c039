"""Estimate the revenue sharing formula from payments using ordinary least squares.

A single aggregation computes the means and covariances for each regression. The three normal
equations are then solved in column expressions, so all years and revenue types are fitted in one
pass.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Maps each predictor (a state attribute) to the name of its coefficient column.
_COEFFICIENT_NAMES = {
    "population": "per_person",
    "land_area_km2": "per_km2",
    "lg_count": "per_lg",
}
# Predictors are collinear if the determinant of their correlation matrix is this close to 0.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_sharing_formula(
    income_df: DataFrame,
    members_df: DataFrame,
    revenue_types: Sequence[str] = ("statutory_allocation", "gross_vat_allocation"),
) -> DataFrame:
    """Regress states' mean payments on their attributes, per year and revenue type.

    ``equal_share`` is the intercept. The coefficients are null if there is no unique solution.
    """
    variables = [*_COEFFICIENT_NAMES, "payment"]
    moments_df = (
        _build_observations(income_df, members_df, revenue_types)
        .groupBy("year", "revenue_type")
        .agg(
            expr("count(*) AS states"),
            *(expr(f"avg({name}) AS mean_{name}") for name in variables),
            *(
                _covariance_expr(a, b)
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in _COEFFICIENT_NAMES
    )
    is_full_rank = f"states > {len(_COEFFICIENT_NAMES)} AND determinant > {_COLLINEARITY_TOLERANCE} * {variance_product}"
    slopes = {
        slope: expr(
            f"if({is_full_rank}, {_determinant_sql(replacing=name)} / determinant, NULL)"
        )
        for name, slope in _COEFFICIENT_NAMES.items()
    }
    mean_contribution = " + ".join(
        f"{slope} * mean_{name}" for name, slope in _COEFFICIENT_NAMES.items()
    )
    explained_variance = " + ".join(
        f"{slope} * {_covariance_column_name(name, 'payment')}"
        for name, slope in _COEFFICIENT_NAMES.items()
    )
    return (
        moments_df.withColumn("determinant", expr(_determinant_sql()))
        .withColumns(slopes)
        .selectExpr(
            "year",
            "revenue_type",
            "states",
            f"mean_payment - ({mean_contribution}) AS equal_share",
            *slopes,
            f"try_divide({explained_variance}, {_covariance_column_name('payment', 'payment')}) AS r_squared",
        )
    )


def _build_observations(
    income_df: DataFrame, members_df: DataFrame, revenue_types: Sequence[str]
) -> DataFrame:
    """Compute the mean positive ``payment`` per state, year and revenue type.

    States with incomplete attributes are excluded.
    """
    complete_members_df = members_df.filter(
        "zone IS NOT NULL AND population IS NOT NULL AND abs(land_area_km2) < double('inf')"
    )
    mean_exprs = (
        expr(f"avg(if({name} > 0, {name}, NULL)) AS {name}") for name in revenue_types
    )
    return (
        income_df.groupBy("state", "year")
        .agg(*mean_exprs)
        .join(complete_members_df, "state")
        .unpivot(
            ["year", *_COEFFICIENT_NAMES],
            list(revenue_types),
            "revenue_type",
            "payment",
        )
        .filter("payment IS NOT NULL")
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_with_".join(sorted((a, b)))


def _covariance_expr(a: str, b: str) -> Column:
    """Build a population covariance aggregate that is exactly 0 if either variable is constant.

    Merging partial aggregates would otherwise leave floating-point noise.
    """
    both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return expr(
        f"if({both_vary}, covar_pop({a}, {b}), 0) AS {_covariance_column_name(a, b)}"
    )


def _determinant_sql(replacing: str | None = None) -> str:
    """Build SQL for the determinant of the predictors' covariance matrix.

    If ``replacing`` names a predictor, return the numerator of its coefficient in Cramer's rule.
    """
    columns = ["payment" if name == replacing else name for name in _COEFFICIENT_NAMES]
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, col) for col in columns]
        for row in _COEFFICIENT_NAMES
    )
    return (
        f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})"
        f" + {c} * ({d} * {h} - {e} * {g}))"
    )
