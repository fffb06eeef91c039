"""Merge and reconcile the monthly table with manually maintained annual totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.functions.dates import count_distinct_months
from tallyloom.functions.numbers import exact_sum
from tallyloom.functions.text import normalize_key
from tallyloom.operators.members import spellings
from tallyloom.schemas import GROSS_COLUMN

HISTORY_YEARS = range(1999, 2025)


def get_latest_history_entries(
    history: DataFrame, members: DataFrame, years: range
) -> DataFrame:
    """Return the latest non-null ``history_amount`` per state in ``members`` and year in ``years``."""
    return (
        history.filter(
            f"amount IS NOT NULL AND year BETWEEN {years[0]} AND {years[-1]}"
        )
        .groupBy(normalize_key("beneficiary").alias("label"), "year")
        .agg(expr("max_by(amount, entry_id) AS history_amount"))
        .join(spellings(members), "label")
        .selectExpr("listed_state AS state", "year", "history_amount")
    )


def _aggregate_yearly_totals(income: DataFrame) -> DataFrame:
    return income.groupBy("state", "year").agg(
        exact_sum(GROSS_COLUMN, "monthly_gross"),
        expr(f"{count_distinct_months('month_number')} AS months"),
    )


def merge_annual_history(
    income: DataFrame,
    history: DataFrame,
    members: DataFrame,
    years: range = HISTORY_YEARS,
) -> DataFrame:
    """Build a yearly series per state from monthly data, falling back to the manual totals."""
    latest_entries = get_latest_history_entries(history, members, years)
    return (
        _aggregate_yearly_totals(income)
        .join(latest_entries, ["state", "year"], "full")
        .selectExpr(
            "state",
            "year",
            "if(months IS NULL, 'history', 'monthly') AS origin",
            "coalesce(monthly_gross, history_amount) AS gross",
            "months",
        )
    )


def reconcile_annual_history(
    income: DataFrame,
    history: DataFrame,
    members: DataFrame,
    years: range = HISTORY_YEARS,
) -> DataFrame:
    """Compare totals for each state and year present in both sources, with a 1% tolerance."""
    return (
        _aggregate_yearly_totals(income)
        .join(get_latest_history_entries(history, members, years), ["state", "year"])
        .select("state", "year", "history_amount", "monthly_gross", "months")
        .withColumn("difference", expr("monthly_gross - history_amount"))
        .withColumn(
            "agrees",
            expr(
                "100 * abs(difference) <= abs(CAST(history_amount AS DECIMAL(38, 0)))"
            ),
        )
    )
