"""Decode workbooks into the table of sheet rows used by the sheet quality checks."""

from pyspark.sql import DataFrame

from tallyloom.sinks.parquet import save_table
from tallyloom.sources.workbooks import scan_workbooks
from tallyloom.workspace import materialize


def extract_sheet_rows(workbooks: DataFrame, errors_path: str) -> DataFrame:
    """Decode workbooks once and return their rows, logging unreadable files to ``errors_path``."""
    scanned = materialize(scan_workbooks(workbooks), "sheet-rows")
    save_table(
        scanned.filter("error IS NOT NULL").select("source_path", "error"), errors_path
    )
    return scanned.filter("error IS NULL").drop("error")
