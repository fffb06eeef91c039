"""Test the side output tables that jobs write and the validation they run first."""

from datetime import datetime

import pytest
from tallyloom.plans.dashboard import check_dimension, refresh_dashboard_tables
from tallyloom.plans.scan import extract_sheet_rows
from tallyloom.quality.sheets import rejected_rows
from tallyloom.sources.tables import read_tables
from tests.builders import make_files_df, make_df, build_income_report
from tests.compare import collect_sorted_rows


def make_sheet_rows_df(spark, sheets):
    rows = [
        (path, datetime(2020, 3, 1), 0, sheet_name, row_index, cells)
        for path, (sheet_name, *sheet_rows) in sheets.items()
        for row_index, cells in enumerate(sheet_rows)
    ]
    return make_df(spark, rows, "sheet_rows")


def test_scan_records_errors_for_unreadable_files(spark, tmp_path):
    files_df = make_files_df(spark, {"good": build_income_report(), "empty": b""})
    sheet_rows_df = extract_sheet_rows(files_df, str(tmp_path / "errors"))
    assert collect_sorted_rows(sheet_rows_df, "source_path") == [("good",)]
    ((path, error),) = spark.read.parquet(str(tmp_path / "errors")).collect()
    assert path == "empty" and "zip" in error


def test_rejected_rows_preserve_raw_cells(spark, members):
    sheet_rows_df = make_sheet_rows_df(
        spark, {"x": ("Income", ["Beneficiaries", "Remarks"], [" Abiaa", "late"])}
    )
    rejected_df = rejected_rows(sheet_rows_df, members)
    assert collect_sorted_rows(rejected_df, "label", "cells") == [
        ("ABIAA", [" Abiaa", "late"])
    ]


@pytest.mark.parametrize(
    "dimension", [["a"], ["a", "b", "b"]], ids=["missing", "repeated"]
)
def test_check_dimension_requires_exactly_one_row_per_key(spark, dimension):
    fact_df = make_df(spark, zip("aab"), "state string")
    with pytest.raises(ValueError, match="'state': 'b'"):
        check_dimension(fact_df, make_df(spark, zip(dimension), "state string"))


def test_duplicate_state_fails_dashboard_refresh_before_writing_facts(
    spark, odd_dir, tmp_path
):
    income_df, beneficiaries_df, *lookup_dfs = read_tables(
        spark,
        odd_dir,
        "monthly_income",
        "beneficiaries",
        "price_index",
        "exchange_rates",
        "holidays",
        "administrations",
    )
    with pytest.raises(ValueError, match="exactly one dimension row"):
        refresh_dashboard_tables(
            str(tmp_path),
            income_df,
            beneficiaries_df.union(beneficiaries_df),
            *lookup_dfs
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["calendar", "states"]
