"""Load deductions and compute each state's net allocation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr

from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.conform import conform_reports
from tallyloom.operators.ingest import compute_run_totals
from tallyloom.plans.load import guard_empty_load
from tallyloom.quality.sheets import build_sheet_audit
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN
from tallyloom.sinks.publish import Sink
from tallyloom.spec import DEDUCTIONS, INCOME, ReportSpec
from tallyloom.workspace import materialize, scratch_scope


@scratch_scope()
def load_deductions(
    sheet_rows: DataFrame,
    members: DataFrame,
    terms: DataFrame,
    sink: Sink,
    audit_sink: Sink,
    spec: ReportSpec = DEDUCTIONS,
) -> None:
    """Overwrite the deductions table from the reports' Deduction sheets.

    Rows are cleaned with the same steps as income. Each file's load status is written to
    ``audit_sink``, including files without a usable sheet.

    Raises:
        NothingToLoad: If no file loads. The deductions table is left unchanged.
    """
    deductions = materialize(
        conform_reports(sheet_rows, members, terms, spec), "deductions"
    )
    audit_sink.write(build_sheet_audit(sheet_rows, deductions, spec))
    totals = compute_run_totals(audit_sink.read(deductions.sparkSession)).first()
    guard_empty_load(totals.total_rows, totals.files_failed)
    sink.write(deductions)


def net_allocation(ledger: DataFrame) -> DataFrame:
    """Compute gross income minus deductions for each state-month that has income.

    ``ledger`` is the output of ``build_ledger``. Income and deduction lines are aggregated together
    rather than joined, which avoids join fan-out.
    """
    return (
        ledger.groupBy(*CELL_KEY)
        .agg(
            exact_sum(GROSS_COLUMN, "gross"),
            exact_sum(DEDUCTIONS.total, "deductions"),
            _has_lines(INCOME).alias("has_income"),
            _has_lines(DEDUCTIONS).alias("has_deductions"),
        )
        .filter("has_income")
        .selectExpr(
            *CELL_KEY,
            "gross",
            "deductions",
            "gross - deductions AS net",
            "has_deductions",
        )
    )


def deduction_burden(ledger: DataFrame, spec: ReportSpec = DEDUCTIONS) -> DataFrame:
    """Sum each deduction type per state and year, with total deductions as a ``share`` of gross.

    State-years without deductions are excluded.
    """
    deduction_columns = spec.measure_names
    return (
        ledger.groupBy("state", "year")
        .agg(
            *(exact_sum(name, name) for name in (GROSS_COLUMN, *deduction_columns)),
            _has_lines(INCOME).alias("has_income"),
            _has_lines(spec).alias("has_deductions"),
        )
        .filter("has_deductions")
        .selectExpr(
            "state",
            "year",
            f"if(has_income, {GROSS_COLUMN}, NULL) AS gross",
            *deduction_columns,
        )
        .withColumn("share", expr(f"try_divide(double({spec.total}), gross)"))
    )


def _has_lines(spec: ReportSpec) -> Column:
    return bool_or(col("sheet_key") == spec.sheet_key)
