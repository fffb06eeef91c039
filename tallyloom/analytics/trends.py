"""Allocation trends: running totals, growth, fiscal years and administrations.

Window functions run only on aggregated data: one state's months, or one row per year or president.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.functions.dates import count_distinct_months, fiscal_parts, month_index
from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.cells import sum_gross_per_cell
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN


def _trailing_month_window(
    start: int | str, end: int = 0, within: str = "state"
) -> str:
    """Build an OVER clause from ``start`` to ``end`` calendar months before the current row.

    The frame is range-based, so missing months still count toward the offsets.
    """
    frame = f"RANGE BETWEEN {start} PRECEDING AND {f'{end} PRECEDING' if end else 'CURRENT ROW'}"
    return f"OVER (PARTITION BY {within} ORDER BY month_index {frame})"


def _build_monthly_series(income: DataFrame) -> DataFrame:
    return sum_gross_per_cell(income).withColumn(
        "month_index", month_index("disbursement_date")
    )


def cumulative_receipts(
    income: DataFrame, start_date: date = date(2020, 1, 1)
) -> DataFrame:
    """Compute each state's monthly running total of gross from ``start_date`` onward."""
    return _build_monthly_series(
        income.filter(f"disbursement_date >= DATE'{start_date}'")
    ).selectExpr(
        *CELL_KEY,
        "gross",
        f"sum(gross) {_trailing_month_window('UNBOUNDED')} AS cumulative_gross",
    )


def compute_period_metrics(income: DataFrame) -> DataFrame:
    """Compute prior-month, year-ago, year-to-date and trailing 12-month gross per state and month."""
    ytd_window = _trailing_month_window(
        "UNBOUNDED", within="state, year(disbursement_date)"
    )
    # Two running totals are cheaper than one sliding frame, which Spark recomputes for every row.
    running_total = f"sum(gross) {_trailing_month_window('UNBOUNDED')}"
    running_total_year_ago = f"sum(gross) {_trailing_month_window('UNBOUNDED', 12)}"
    return (
        _build_monthly_series(income)
        .selectExpr(
            "*",
            f"sum(gross) {_trailing_month_window(1, 1)} AS previous_month",
            f"sum(gross) {_trailing_month_window(12, 12)} AS previous_year",
            f"{running_total} - coalesce({running_total_year_ago}, 0) AS trailing_year",
            f"count(*) {_trailing_month_window(11)} AS trailing_months",
        )
        .selectExpr(
            *CELL_KEY,
            "gross",
            "previous_month",
            "previous_year",
            "try_divide(double(gross), previous_year) - 1 AS year_growth",
            f"sum(gross) {ytd_window} AS year_to_date",
            "trailing_year",
            "trailing_months",
        )
    )


def yearly_growth(income: DataFrame) -> DataFrame:
    """Compute year-over-year growth on the monthly average, so partial years are comparable."""
    previous_year_window = (
        "OVER (ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    growth = f"try_divide(average_per_month, max(average_per_month) {previous_year_window}) - 1"
    return (
        income.groupBy("year")
        .agg(
            expr(f"{count_distinct_months('month_number')} AS months"),
            exact_sum(GROSS_COLUMN, "total"),
        )
        .withColumn("average_per_month", expr("double(total) / months"))
        .withColumn("growth", expr(growth))
    )


def compare_periods(income: DataFrame) -> DataFrame:
    """Compare administrations by monthly average, since terms differ in length."""
    previous_average = "lag(average_per_month) OVER (ORDER BY first_month, president)"
    return (
        income.groupBy("president")
        .agg(
            expr("min(disbursement_date) AS first_month"),
            expr("max(disbursement_date) AS last_month"),
            expr("count(DISTINCT disbursement_date) AS months"),
            exact_sum(GROSS_COLUMN, "total"),
        )
        .withColumn("average_per_month", expr("double(total) / months"))
        .withColumn(
            "change", expr(f"try_divide(average_per_month, {previous_average}) - 1")
        )
    )


def compute_fiscal_year_totals(income: DataFrame) -> DataFrame:
    """Sum gross per state and fiscal year, pivoted by quarter; quarters with no rows are null."""
    month_count = count_distinct_months("fiscal_month")
    return (
        income.withColumns(fiscal_parts("disbursement_date"))
        .groupBy("state", "fiscal_year")
        .agg(
            *(
                exact_sum(f"if(fiscal_quarter = {q}, {GROSS_COLUMN}, NULL)", f"q{q}")
                for q in (1, 2, 3, 4)
            ),
            exact_sum(GROSS_COLUMN, "gross"),
            expr(f"{month_count} AS months"),
            expr(f"{month_count} = 12 AS complete"),
        )
    )
