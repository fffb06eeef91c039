"""Forecast each state's allocations as its recent level times the projected revenue pool.

The model is fitted with medians on a log scale, so state levels and the trend are robust to
outliers such as a duplicated report, a unit error or a one-off reform.
"""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from tallyloom.functions.dates import MonthRange, month_index
from tallyloom.functions.numbers import doubled_median
from tallyloom.operators.cells import sum_gross_per_cell
from tallyloom.operators.ranking import compute_exact_medians
from tallyloom.workspace import materialize

HELD_OUT_MONTHS = MonthRange(date(2024, 2, 1), date(2024, 7, 1))

# Lookback windows, in observed months, for estimating the state and pool levels.
_RECENT_CELL_COUNT = 12
_RECENT_POOL_COUNT = 6


def forecast_allocations(
    income_df: DataFrame, horizon: MonthRange = HELD_OUT_MONTHS
) -> DataFrame:
    """Forecast every state's allocations over ``horizon``, using only earlier months.

    Each row has the ``forecast``, the ``actual`` gross if available, and a ``baseline`` equal to
    the mean of the state's latest twelve months.
    """
    series_df = materialize(_build_state_series(income_df, horizon), "series")
    pool_index = _compute_pool_index(series_df)
    drift, intercept = _extrapolate_pool_trend(pool_index)

    first_month = min(pool_index, default=0)
    pool_index_sql = ", ".join(
        f"{pool_index.get(month, 0.0)}D" for month in range(first_month, 1)
    )
    levels_sql = f"""
        array_sort(transform(slice(paid, 1, {_RECENT_CELL_COUNT}),
                             c -> ln(c.gross) - array({pool_index_sql})[c.month - {first_month}]))"""
    recent_gross_sql = f"slice(past.gross, 1, {_RECENT_CELL_COUNT})"
    return (
        series_df.withColumn("levels", expr(levels_sql))
        .selectExpr(
            "state",
            "actuals",
            f"{doubled_median('levels')} / 2 AS level",
            f"aggregate({recent_gross_sql}, 0D, (sum, gross) -> sum + gross) / size({recent_gross_sql}) AS baseline",
        )
        .select("*", posexplode(horizon.months()).alias("month", "disbursement_date"))
        .selectExpr(
            "state",
            "disbursement_date",
            f"coalesce(exp(level + {intercept}D + {drift}D * month), 0) AS forecast",
            "baseline",
            "actuals[month] AS actual",
        )
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the exact median relative errors of the forecast and the baseline.

    Only months with a positive ``actual`` are included.
    """
    errors_df = forecasts_df.filter("actual > 0").selectExpr(
        "state",
        "abs(forecast - actual) / actual AS forecast_error",
        "abs(baseline - actual) / actual AS baseline_error",
    )
    medians_df = compute_exact_medians(
        materialize(errors_df, "errors"), errors_df.columns[1:], spread_by="state"
    )
    return medians_df.withColumnRenamed("count", "cells")


def _build_state_series(income_df: DataFrame, horizon: MonthRange) -> DataFrame:
    """Collect each state's ``past`` and ``paid`` cells, latest first, and its horizon ``actuals``.

    Months are offsets from the start of the horizon, so past months are negative.
    """
    month_offset = month_index("disbursement_date") - month_index(
        f"DATE'{horizon.first}'"
    )
    past_cell_sql = "if(month < 0, struct(month, double(gross) AS gross), NULL)"
    return (
        sum_gross_per_cell(
            income_df.filter(f"disbursement_date <= DATE'{horizon.last}'")
        )
        .withColumn("month", month_offset)
        .groupBy("state")
        .agg(
            expr(f"sort_array(collect_list({past_cell_sql}), false) AS past"),
            expr("collect_list(if(month >= 0, struct(month, gross), NULL)) AS actuals"),
        )
        .filter("size(past) > 0")
        .selectExpr(
            "state",
            "past",
            "filter(past, c -> c.gross > 0) AS paid",
            "map_from_entries(actuals) AS actuals",
        )
    )


def _compute_pool_index(series_df: DataFrame) -> dict[int, float]:
    """Compute, per past month, the median log ratio of each state's gross to its own median.

    An exact median is deterministic. Spark computes it from a count per distinct value, so rounding
    bounds the aggregation buffer regardless of the number of states.
    """
    pool_index_df = (
        series_df.selectExpr("paid", "sort_array(paid.gross) AS amounts")
        .selectExpr("paid", f"{doubled_median('amounts')} / 2 AS usual")
        .selectExpr("usual", "inline(paid)")
        .groupBy("month")
        .agg(expr("median(round(ln(gross / usual), 4))"))
    )
    return dict(pool_index_df.collect())


def _extrapolate_pool_trend(pool_index: dict[int, float]) -> tuple[float, float]:
    """Return the pool's monthly drift and its recent level extrapolated to month 0."""
    yoy_changes = [
        level - pool_index[month - 12]
        for month, level in pool_index.items()
        if month - 12 in pool_index
    ]
    drift = median(yoy_changes) / 12 if yoy_changes else 0.0
    detrended = [
        pool_index[month] - drift * month
        for month in sorted(pool_index)[-_RECENT_POOL_COUNT:]
    ]
    return drift, median(detrended) if detrended else 0.0
