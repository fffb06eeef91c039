"""Identify report files and derive their reporting period from the file path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

from tallyloom.functions.dates import parse_month_from_filename, month_name, month_start
from tallyloom.functions.text import base_name
from tallyloom.sources.files import year_folders_predicate

# The workbook extension (case-sensitive) and the prefix of the lock file for an open workbook.
WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"


def is_workbook() -> Column:
    return expr(
        f"""endswith(source_path, '{WORKBOOK_SUFFIX}')
            AND NOT startswith(substring_index(source_path, '/', -1), '{LOCK_FILE_PREFIX}')"""
    )


def folder_year() -> Column:
    """Return the year parsed from the top-level folder name, or null. The file name is ignored."""
    return expr("int(nullif(regexp_extract(source_path, '^([1-9][0-9]{3})/', 1), ''))")


def discover_files(files: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to rows from workbooks at any depth under the given year folders."""
    return files.filter(year_folders_predicate(years)).filter(is_workbook())


def attach_lineage(files: DataFrame) -> DataFrame:
    """Add ``source_file``, the base name used to trace a published row back to its report."""
    return files.withColumn("source_file", base_name("source_path"))


def attach_period(files: DataFrame, strip_extension: bool = False) -> DataFrame:
    """Add period columns from the folder's year and the file name's month (0 if not found)."""
    file_name = base_name("source_path")
    if strip_extension:
        file_name = regexp_replace(file_name, r"\.[^.]*\z", "")
    dated_df = files.withColumns(
        {"year": folder_year(), "month_number": parse_month_from_filename(file_name)}
    )
    return dated_df.withColumns(
        {
            "month_name": month_name("month_number"),
            "disbursement_date": month_start("year", "month_number"),
        }
    )


def order_manifest(files: DataFrame) -> DataFrame:
    """Sort files by year and path for display. Loads do not depend on this order."""
    return files.orderBy("year", "source_path")


def partition_inventory(
    files: DataFrame, years: Sequence[int], present_years: Sequence[int] = ()
) -> DataFrame:
    """Return, for each expected year, whether its folder exists and its file counts by type.

    Empty folders do not appear in a file listing, so pass their years in ``present_years``.
    """
    values_sql = ", ".join(f"({year:d}, {year in present_years})" for year in years)
    expected_folders = files.sparkSession.sql(
        f"VALUES {values_sql} AS folders(year, present)"
    )
    found_files = files.filter(year_folders_predicate(years)).select(
        folder_year().alias("year"),
        is_workbook().alias("workbook"),
        expr("size(split(source_path, '/')) = 2 AS direct"),
        expr("true AS present"),
    )
    return (
        found_files.unionByName(expected_folders, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            expr("any(present) AS folder_exists"),
            expr("count_if(workbook AND direct) AS direct_workbooks"),
            expr("count_if(workbook) AS all_workbooks"),
            expr("count_if(NOT workbook) AS ignored_files"),
        )
    )
