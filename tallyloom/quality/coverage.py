"""Completeness and uniqueness checks: each state should have exactly one row per month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from tallyloom.functions.dates import MonthRange
from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.skew import join_group_totals, skew_join
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN
from tallyloom.workspace import materialize

# The months for which reports were published as workbooks.
REPORTED_MONTHS = MonthRange(date(2020, 1, 1), date(2024, 7, 1))


def missing_cells(
    income: DataFrame, members: DataFrame, month_range: MonthRange = REPORTED_MONTHS
) -> DataFrame:
    """Return each listed state's missing months, with the start and length of the enclosing gap.

    Gaps are derived from the months present for each state, which avoids a cross join of states
    and months.
    """
    first_month = month_range.first
    month_offset_expr = f"(year(disbursement_date) - {first_month.year}) * 12 + month(disbursement_date) - {first_month.month}"
    present_months = (
        income.filter(month_range.contains("disbursement_date"))
        .groupBy("state")
        .agg(expr(f"collect_set({month_offset_expr}) AS present"))
    )
    # Append the month after the range as a sentinel that closes a trailing gap.
    gap_ends_expr = (
        f"sort_array(array_append(coalesce(present, array()), {len(month_range)}))"
    )
    gaps_expr = """
        filter(transform(ends, (stop, i) -> struct(nvl(get(ends, i - 1) + 1, 0) AS start, stop)),
               gap -> gap.start < gap.stop)"""
    return (
        members.join(present_months, "state", "left")
        .selectExpr("state", f"{gap_ends_expr} AS ends")
        .selectExpr("state", f"inline({gaps_expr})")
        .selectExpr("*", "explode(sequence(start, stop - 1)) AS month")
        .selectExpr(
            "state",
            f"add_months(DATE'{first_month}', month) AS disbursement_date",
            f"add_months(DATE'{first_month}', start) AS gap_start",
            "stop - start AS gap_months",
        )
    )


def short_months(
    income: DataFrame, members: DataFrame, month_range: MonthRange = REPORTED_MONTHS
) -> DataFrame:
    """Return the office-months with fewer states than expected, along with their source files."""
    office_month_key = ["office", "disbursement_date"]
    state_offices = members.filter("office IS NOT NULL").select("state", "office")
    income_in_range = income.filter(month_range.contains("disbursement_date"))
    state_counts = (
        income_in_range.select(*CELL_KEY)
        .distinct()
        .join(state_offices, "state")
        .groupBy(*office_month_key)
        .agg(expr("count(*) AS states_found"))
    )
    incomplete_months = materialize(
        state_offices.groupBy("office")
        .agg(expr("count(*) AS states_expected"))
        .withColumn("disbursement_date", explode(month_range.months()))
        .join(state_counts, office_month_key, "left")
        .fillna({"states_found": 0})
        .filter("states_found < states_expected"),
        "short-months",
    )
    affected_keys = (
        incomplete_months.filter("states_found > 0")
        .select(*office_month_key)
        .join(state_offices, "office")
    )
    source_files = (
        skew_join(income_in_range, affected_keys, CELL_KEY)
        .select(*office_month_key, "source_file")
        .distinct()
    )
    return (
        incomplete_months.join(source_files, office_month_key, "left")
        .groupBy(*office_month_key, "states_expected", "states_found")
        .agg(expr("sort_array(collect_list(source_file)) AS source_files"))
    )


def duplicate_cells(income: DataFrame) -> DataFrame:
    """Return the row count and gross per source file for each state-month with multiple rows."""
    duplicate_keys = income.groupBy(*CELL_KEY).count().filter("count > 1")
    file_totals = (
        skew_join(income, duplicate_keys, CELL_KEY, "left_semi")
        .groupBy(*CELL_KEY, "source_file")
        .agg(expr("count(*) AS file_rows"), exact_sum(GROSS_COLUMN, "file_gross"))
    )
    return join_group_totals(
        materialize(file_totals, "repeated-cells"),
        CELL_KEY,
        "source_file",
        expr("sum(file_rows) AS cell_rows"),
        expr("count(*) AS cell_files"),
    )
