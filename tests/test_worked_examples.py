"""Test analyses and quality checks against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.queries.catalog import all_queries
from tests.builders import make_income_row, make_beneficiary, month, write_data_folder
from tests.compare import assert_same_rows, collect_sorted_rows

QUERIES = all_queries()
DEC19 = month(-1)
JAN20 = month(0)
MAR20 = month(2)
MAY23 = month(40)
EARLIER = datetime(2024, 1, 1)
LATER = datetime(2024, 1, 2)


def paid(state, day, statutory, oil, vat, gross, **overrides):
    components = {
        "statutory_allocation": statutory,
        "oil_derivation": oil,
        "gross_vat_allocation": vat,
    }
    return make_income_row(state, day, gross, **components, **overrides)


INPUT_TABLES = {
    "monthly_income": [
        paid("A", DEC19, 100, 0, 0, 100),
        # An exact duplicate, and a second edition from another source file.
        paid("A", JAN20, 100, 200, 100, 400),
        paid("A", JAN20, 100, 200, 100, 400),
        paid("A", JAN20, 95, 0, 0, 100, source_file="new.xlsx"),
        paid("A", MAR20, 0, 0, 0, 0, lg_count=0),
        # B ties with A on total gross and total oil derivation.
        paid("B", JAN20, 0, 100, 600, 694),
        paid("B", MAY23, 0, 300, 0, 306, lg_count=3),
        # States that are missing from the beneficiaries table.
        paid("a", MAY23, 50, 0, 0, 50),
        paid("É", MAY23, 0, 200, 0, 0),
    ],
    "beneficiaries": [
        make_beneficiary("A", oil_status="Yes", population=100),
        make_beneficiary("B", population=300),
        make_beneficiary("C"),
    ],
    "price_index": [
        (JAN20, Decimal(50), EARLIER),
        (JAN20, Decimal(100), LATER),
        (JAN20, Decimal(90), LATER),
        (MAR20, None, LATER),
        (MAY23, Decimal(200), EARLIER),
        (MAY23, Decimal(200), EARLIER),
        (MAY23, Decimal(0), LATER),
    ],
    "exchange_rates": [
        (JAN20, Decimal(9), EARLIER),
        (JAN20, Decimal(2), LATER),
        (JAN20, Decimal(1), LATER),
        (date(2020, 3, 2), Decimal(10), EARLIER),
        (date(2021, 1, 1), Decimal(0), LATER),
    ],
}

EXPECTED_ROWS = {
    "yearly_summary": [
        (2019, 1, 1, 100, "100"),
        (2020, 2, 5, 1594, "1,594"),
        (2023, 1, 3, 356, "356"),
    ],
    "distinct_entities": [("A",), ("B",), ("a",), ("É",)],
    "entity_coverage": [("A", 5, 3), ("B", 2, 2), ("a", 1, 1), ("É", 1, 1)],
    "top_entities": [
        (1, "A", 1000, "1,000"),
        (2, "B", 1000, "1,000"),
        (3, "a", 50, "50"),
        (4, "É", 0, "0"),
    ],
    "cumulative_receipts": [
        ("A", JAN20, 900, 900),
        ("A", MAR20, 0, 900),
        ("B", JAN20, 694, 694),
        ("B", MAY23, 306, 1000),
        ("a", MAY23, 50, 50),
        ("É", MAY23, 0, 0),
    ],
    "compare_periods": [
        ("Early", DEC19, MAR20, 3, 1694, 1694 / 3, None),
        ("Late", MAY23, MAY23, 1, 356, 356.0, 356 * 3 / 1694 - 1),
    ],
    "derivation_ranking": [
        ("A", 400, 1, 0.4, 0.4, 1),
        ("B", 400, 1, 0.4, 0.4, 2),
        ("É", 200, 3, 0.2, None, 1),
    ],
    "neutral_allocation": [
        ("A", 595, 1000, 2, 1, 1),
        ("B", 600, 1000, 1, 1, 0),
        ("a", 50, 50, 3, 3, 0),
        ("É", 0, 0, 4, 4, 0),
    ],
    "per_unit_allocation": [
        ("A", DEC19, "old.xlsx", 10, 100, 10.0, 1.0),
        ("A", JAN20, "new.xlsx", 10, 100, 10.0, 1.0),
        *[("A", JAN20, "old.xlsx", 10, 400, 40.0, 4.0)] * 2,
        ("A", MAR20, "old.xlsx", 0, 0, None, 0.0),
        ("B", JAN20, "old.xlsx", 10, 694, 69.4, 694 / 300),
        ("B", MAY23, "old.xlsx", 3, 306, 102.0, 1.02),
        ("a", MAY23, "old.xlsx", 10, 50, 5.0, None),
        ("É", MAY23, "old.xlsx", 10, 0, 0.0, None),
    ],
    "deflate": [
        ("A", DEC19, 100, None, None),
        ("A", JAN20, 900, 100, 900.0),
        ("A", MAR20, 0, None, None),
        ("B", JAN20, 694, 100, 694.0),
        ("B", MAY23, 306, 200, 153.0),
        ("a", MAY23, 50, 200, 25.0),
        ("É", MAY23, 0, 200, 0.0),
    ],
    "convert_currency": [
        ("A", DEC19, 100, None, None, None),
        ("A", JAN20, 900, JAN20, 2, 450.0),
        ("A", MAR20, 0, JAN20, 2, 0.0),
        ("B", JAN20, 694, JAN20, 2, 347.0),
        ("B", MAY23, 306, date(2020, 3, 2), 10, 30.6),
        ("a", MAY23, 50, date(2020, 3, 2), 10, 5.0),
        ("É", MAY23, 0, date(2020, 3, 2), 10, 0.0),
    ],
    "yearly_growth": [
        (2019, 1, 100, 100.0, None),
        (2020, 2, 1594, 797.0, 6.97),
        (2023, 1, 356, 356.0, None),
    ],
    "reconcile_totals": [
        ("B", JAN20, "old.xlsx", 694, 700, -6),
        ("B", MAY23, "old.xlsx", 306, 300, 6),
        ("É", MAY23, "old.xlsx", 0, 200, -200),
    ],
    "dimension_violations": [
        ("A", MAR20, "old.xlsx", "lg_count", 0, 10),
        ("B", JAN20, "old.xlsx", "oil_derivation", 100, 0),
        ("B", MAY23, "old.xlsx", "lg_count", 3, 10),
        ("B", MAY23, "old.xlsx", "oil_derivation", 300, 0),
        ("a", MAY23, "old.xlsx", "unlisted_state", None, None),
        ("É", MAY23, "old.xlsx", "unlisted_state", None, None),
    ],
    "duplicate_cells": [
        ("A", JAN20, "new.xlsx", 1, 100, 3, 2),
        ("A", JAN20, "old.xlsx", 2, 800, 3, 2),
    ],
    "split_vat_pool": [
        ("A", JAN20, 200, 200.0, 60.0, -60.0, -0.375),
        ("B", JAN20, 600, 200.0, 180.0, 220.0, 1.375),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("example"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder).collect(), EXPECTED_ROWS[name])


def test_revenue_breakdown_includes_all_subtotals(spark, folder):
    amounts = {
        row[:4]: row.amount
        for row in QUERIES["revenue_breakdown"](spark, folder).collect()
    }
    assert len(amounts) == (5 + 4 + 2 + 1) * (6 + 1)
    assert amounts[0, "A", "Early", "oil_derivation"] == 400
    assert amounts[1, "B", "Late", None] == 300
    assert amounts[2, "a", None, "others_income"] == 0
    assert amounts[3, "A", None, None] == 995
    assert amounts[4, None, "Late", "oil_derivation"] == 500
    assert amounts[5, None, "Early", None] == 1695
    assert amounts[6, None, None, "gross_vat_allocation"] == 800
    assert amounts[7, None, None, None] == 2245


def test_missing_cells_groups_consecutive_months_into_gaps(spark, folder):
    gaps = [("A", 1, 1), ("A", 3, 52), ("B", 1, 39), ("B", 41, 14), ("C", 0, 55)]
    assert collect_sorted_rows(QUERIES["missing_cells"](spark, folder)) == [
        (state, month(offset), month(start), length)
        for state, start, length in gaps
        for offset in range(start, start + length)
    ]
