"""Tests for header matching and sheet row cleaning, using hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyloom import INCOME, ReportColumn, ReportSpec, presets
from tallyloom.operators.conform import conform_reports, union_reports
from tallyloom.operators.sheets import ROWS_PER_BLOCK
from tallyloom.operators.terms import assign_period
from tallyloom.quality.sheets import build_header_mapping
from tallyloom.sources.tables import read_tables
from tests.builders import make_df
from tests.compare import collect_sorted_rows

UPLOADED_AT = datetime(2021, 4, 1)
HEADER_CASES = {
    "exact beats leftmost": (
        ["Net Statutory Allocation", "Statutory Allocation"],
        {"statutory_allocation": (1, "exact")},
    ),
    "exact needs the same case": (
        ["Net Statutory Allocation", "STATUTORY ALLOCATION"],
        {"statutory_allocation": (0, "fuzzy")},
    ),
    "padding is ignored": (["\xa0LGs\t"], {"lg_count": (0, "exact")}),
    "part of a header is enough": (["VAT"], {"gross_vat_allocation": (0, "fuzzy")}),
    "a rewording is not": (["Other Income", "State"], {}),
    "the loser does not try again": (
        ["Total", "Ecology Fund"],
        {"total_gross_amount": (0, "fuzzy")},
    ),
    "a blank header matches everything": (
        [" ", "No. of LGs", "Beneficiaries"],
        {"total_gross_amount": (0, "fuzzy"), "state": (2, "exact")},
    ),
    "a standard name passes through": (["state"], {"state": (0, "passthrough")}),
    "the left of two columns stays": (
        ["lg_count", "LGs", "LGs"],
        {"lg_count": (0, "passthrough")},
    ),
    "a column needs a header": ([None, "LGs"], {"lg_count": (1, "exact")}),
}


def sheet(rows, path="2021/2021 Mar x.xlsx", name="Income", index=0):
    indexed_rows = rows.items() if isinstance(rows, dict) else enumerate(rows)
    return [
        (path, UPLOADED_AT, index, name, row_index, cells)
        for row_index, cells in indexed_rows
    ]


@pytest.fixture(scope="module")
def mappings(spark):
    rows = [
        row
        for case, (headers, _) in HEADER_CASES.items()
        for row in sheet([headers, ["1"] * len(headers)], case)
    ]
    return build_header_mapping(make_df(spark, rows, "sheet_rows")).collect()


@pytest.mark.parametrize("case", HEADER_CASES)
def test_header_matching(mappings, case):
    actual = {
        m.name: (m.col_index, m.match_kind) for m in mappings if m.source_path == case
    }
    assert actual == HEADER_CASES[case][1]


@pytest.mark.parametrize(
    "nothing, data", [(None, " "), ("", "-"), ("#N/A N/A", "N/A "), ("nan", "NAN")]
)
def test_empty_column_is_excluded_from_header_matching(spark, nothing, data):
    df = make_df(
        spark, sheet([["Total", "Ecology Fund"], [nothing, data]]), "sheet_rows"
    )
    assert collect_sorted_rows(build_header_mapping(df), "name", "col_index") == [
        ("total_ecology_fund", 1)
    ]


def test_conforms_dirty_sheet_to_typed_rows(spark, members, terms):
    raw_rows = [
        ["S/N", "Total Gross Amount", "No. of LGs", "Beneficiaries"],
        ["1", "1,234.99", "17", "\tabia\xa0"],
        [],
        ["2", "-", "3000000000", "fct"],
        [None, "1,234", None, "Grand Total"],
        ["3", "5", "1", "Akwa  Ibom"],
    ]
    path = "2023/north/2020 May Report.xlsx"
    rows = sheet(raw_rows, path, " INCOME", 1) + sheet(raw_rows, path, "Income", 2)
    period = (2023, 5, "May", date(2023, 5, 1), "Late", "2020 May Report.xlsx")
    assert collect_sorted_rows(
        conform_reports(make_df(spark, rows, "sheet_rows"), members, terms)
    ) == [
        (path, 1, "Abia", 17, 0, 0, 0, 0, 0, 0, 1234, *period),
        (path, 3, "FCT", 0, 0, 0, 0, 0, 0, 0, 0, *period),
    ]


def test_conforms_sheet_spanning_multiple_blocks(spark, members, terms):
    later_index = 3 * ROWS_PER_BLOCK
    max_index = 2**31 - 1
    raw_rows = {
        0: ["Beneficiaries", "Total"],
        1: ["Abia"],
        later_index: ["FCT"],
        max_index: ["Abia", "7"],
    }
    conformed_df = conform_reports(
        make_df(spark, sheet(raw_rows), "sheet_rows"), members, terms
    )
    assert collect_sorted_rows(conformed_df, "row_index", "total_gross_amount") == [
        (1, 0),
        (later_index, 0),
        (max_index, 7),
    ]


@pytest.mark.parametrize(
    "repair, expected",
    [
        (None, [("Abia", 3, 5)]),
        ("strip_extension", [("Abia", 3, 5), ("FCT", 4, 1)]),
        ("keep_signs", [("Abia", 3, -5)]),
        ("repair_names", [("Abia", 3, 5), ("Akwa Ibom", 3, 2)]),
    ],
)
def test_repair_options_apply_independently(spark, members, terms, repair, expected):
    header = ["Beneficiaries", "Total"]
    rows = sheet([header, ["Abia", "-5"], ["Akwa-Ibom", "2"], ["Akwa--Ibom", "3"]])
    rows += sheet([header, ["FCT", "1"]], "2021/2021 April.xlsx")
    spec = replace(INCOME, **{repair: True}) if repair else INCOME
    conformed_df = conform_reports(
        make_df(spark, rows, "sheet_rows"), members, terms, spec
    )
    assert (
        collect_sorted_rows(conformed_df, "state", "month_number", "total_gross_amount")
        == expected
    )


def test_spec_defines_sheet_name_headers_and_years(spark, members, terms):
    spec = ReportSpec(
        "Grants", (ReportColumn("Donors' {share}", "aid"),), "Region", (1999,)
    )
    raw_rows = [["Donors' {share}", "Region"], ["12", "abia"]]
    rows = sheet(raw_rows, "1999/Jan x.xlsx", "grants") + sheet(
        raw_rows, "2021/Jan x.xlsx", "grants"
    )
    conformed_df = conform_reports(
        make_df(spark, rows, "sheet_rows"), members, terms, spec
    )
    assert collect_sorted_rows(conformed_df, "state", "aid", "year") == [
        ("Abia", 12, 1999)
    ]


@pytest.mark.parametrize(
    "change",
    [{"years": ()}, {"years": (20,)}, {"measures": (ReportColumn("Year", "year"),)}],
)
def test_rejects_invalid_spec(change):
    with pytest.raises(ValueError):
        replace(INCOME, **change)


def test_results_do_not_depend_on_partitioning_or_join_strategy(
    spark, odd_dir, configure
):
    df, *lookups = read_tables(
        spark, odd_dir, "sheet_rows", "beneficiaries", "administrations"
    )
    expected = collect_sorted_rows(conform_reports(df, *lookups))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_sorted_rows(conform_reports(df.repartition(5, "row_index"), *lookups))
        == expected
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, [("Abia", 1)], "state string, a int")
    second_df = make_df(spark, [(2, "Abia")], "b int, state string")
    assert collect_sorted_rows(union_reports(first_df, second_df, first_df)) == [
        ("Abia", None, 2),
        ("Abia", 1, None),
        ("Abia", 1, None),
    ]


def test_handover_month_is_assigned_to_incoming_president(spark):
    expected = {
        date(1999, 1, 1): "Jonathan",
        date(2015, 4, 1): "Jonathan",
        date(2015, 5, 1): "Buhari",
        date(2023, 4, 1): "Buhari",
        date(2023, 5, 1): "Tinubu",
        None: None,
    }
    months_df = make_df(spark, [(day,) for day in expected], "disbursement_date date")
    assigned_df = assign_period(
        months_df, presets.default_terms(spark), range(1999, 2024)
    )
    assert dict(assigned_df.collect()) == expected
