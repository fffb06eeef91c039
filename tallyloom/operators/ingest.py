"""Ingest workbook files into typed rows with a load status per file.

Each decoded block includes its header, so unlike stored sheet rows, workbooks need no shuffle to
join rows to their layouts. The result is one table of *lines* used by both the load and its audit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from tallyloom.functions.dates import month_start
from tallyloom.operators.conform import (
    FILE_COLUMNS,
    clean_lines,
    locate_columns,
    project_canonical,
)
from tallyloom.operators.headers import resolve_headers
from tallyloom.operators.manifest import attach_lineage, attach_period, discover_files
from tallyloom.operators.terms import assign_period
from tallyloom.sources.files import FileSystemFactory, open_filesystem
from tallyloom.sources.workbooks import read_sheet_blocks
from tallyloom.spec import INCOME, ReportSpec

AUDIT_SCHEMA = "source_path string, year int, month_number int, status string, row_count bigint, detail string"

# The first file-level failure, if any. These prevent a load regardless of the file's data rows.
_FAILURE_EXPR = """
CASE WHEN month_number = 0
     THEN struct('no_month' AS status, 'the file name holds no month' AS detail)
     WHEN error IS NOT NULL
     THEN struct('unreadable' AS status, error AS detail)
     WHEN sheet_index IS NULL
     THEN struct('no_sheet' AS status, 'sheets found: ' || array_join(sheet_names, ', ') AS detail)
     WHEN positions[0] IS NULL AND array_max(positions) IS NOT NULL
     THEN struct('no_key_column' AS status, 'headers found: ' || array_join(header, ', ') AS detail)
END"""


def ingest(
    files: DataFrame,
    members: DataFrame,
    spec: ReportSpec = INCOME,
    connect: FileSystemFactory = open_filesystem,
) -> DataFrame:
    """Read the workbooks in ``files`` into typed lines.

    ``state`` is non-null only for lines that should be loaded. Every workbook produces at least one
    line, and ``failure`` holds the reason if it cannot be loaded. Files with no month in their name
    are not opened.
    """
    workbooks = attach_period(discover_files(files, spec.years), spec.strip_extension)
    files_to_read = workbooks.withColumns(
        {
            name: expr(f"if(month_number > 0, {name}, NULL)")
            for name in ("content", "base")
        }
    )
    blocks = (
        read_sheet_blocks(files_to_read, spec.sheet_key, connect)
        .transform(attach_lineage)
        .transform(attach_period, spec.strip_extension)
        .transform(resolve_headers, spec)
        .transform(locate_columns)
        .withColumn("failure", expr(_FAILURE_EXPR))
    )
    lines = (
        blocks.selectExpr(*FILE_COLUMNS, "failure", "positions", "inline_outer(rows)")
        .withColumn("cells", expr("if(row_index > 0, cells, NULL)"))
        .transform(project_canonical, spec)
        .drop("positions", "cells")
    )
    return (
        clean_lines(lines, members, spec)
        .withColumn("state", expr("if(listed, state, NULL)"))
        .drop("label", "listed")
    )


def select_loaded_rows(
    lines: DataFrame, terms: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Return the rows to publish, prefixed with their source file and row index."""
    valid_df = lines.filter("state IS NOT NULL")
    return assign_period(valid_df, terms, spec.years).select(*spec.traced_columns)


def count_rows_per_file(lines: DataFrame) -> DataFrame:
    """Count the rows loaded from each workbook, including duplicates."""
    by_file = lines.groupBy("source_path", "year", "month_number", "failure")
    return by_file.agg(expr("count(state) AS row_count"))


def flag_empty_reports(files: DataFrame) -> DataFrame:
    """Set ``failure`` for files that were readable but contain no valid rows."""
    empty_failure_sql = (
        "struct('no_valid_rows' AS status, 'no row names a listed state' AS detail)"
    )
    return files.withColumn(
        "failure",
        expr(f"coalesce(failure, if(row_count = 0, {empty_failure_sql}, NULL))"),
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Return one audit row per workbook with its load status, row count and any failure reason."""
    return flag_empty_reports(count_rows_per_file(lines)).selectExpr(
        "source_path",
        "year",
        "month_number",
        "coalesce(failure.status, 'ok') AS status",
        "row_count",
        "coalesce(failure.detail, 'loaded') AS detail",
    )


def compute_run_totals(audit: DataFrame) -> DataFrame:
    """Aggregate an audit into one row counting processed files, failed files and loaded rows."""
    return audit.selectExpr(
        "count_if(status = 'ok') AS files_processed",
        "count_if(status != 'ok') AS files_failed",
        "coalesce(sum(row_count), 0) AS total_rows",
    )


def load_summary(lines: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Return a single row of summary metrics for a load.

    If a materialized ``audit`` is provided, ``lines`` is scanned only to count distinct states.
    Otherwise it is scanned twice, so pass a materialized DataFrame.
    """
    if audit is None:
        row_count = count("state")
        month = expr("if(state IS NULL, NULL, disbursement_date)")
    else:
        row_count = F.sum("row_count")
        month = when(audit["row_count"] > 0, month_start("year", "month_number"))
    by_file = (lines if audit is None else audit).groupBy("source_path")
    file_stats = by_file.agg(F.max(month).alias("month"), row_count.alias("row_count"))
    return file_stats.selectExpr(
        "count_if(row_count > 0) AS files_processed",
        "count_if(row_count = 0) AS files_failed",
        "coalesce(sum(row_count), 0) AS total_rows",
        "min(month) AS first_date",
        "max(month) AS last_date",
    ).withColumn("states", lines.selectExpr("count(DISTINCT state)").scalar())
