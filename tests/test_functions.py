"""Tests for text, number and date functions. The malformed cells and file names are synthetic."""

import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.functions.dates import (
    MonthRange,
    parse_month_from_filename,
    month_name,
    month_start,
)
from tallyloom.functions.numbers import (
    clean_number,
    exact_sum,
    format_amount,
    parse_number,
)
from tallyloom.functions.sql import text_literal
from tallyloom.functions.text import WHITE_SPACE, normalize_key
from tests.builders import make_df


def evaluate_expression(spark, column, values, dtype="string"):
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = make_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", column).collect())


def test_parses_month_from_first_whole_word_match(spark):
    expected = {
        "2021 Mar Report.xlsx": 3,
        "report_october_2022.xlsx": 10,
        "2020-Sept-final.xlsx": 9,
        "2023 (Jun.) x.xlsx": 6,
        "Dec Jan 2021.xlsx": 12,
        "2020\xa0may\tx.xlsx": 5,
        "Market July": 7,
        "2020 April.xlsx": 0,
        "2020Apr x.xlsx": 0,
        "2020-04 x.xlsx": 0,
        "x.Jan y.xlsx": 0,
        "Janu x.xlsx": 0,
        "": 0,
    }
    assert (
        evaluate_expression(spark, parse_month_from_filename("value"), expected)
        == expected
    )


def test_month_name_and_start_handle_invalid_month_numbers(spark):
    names = {1: "January", 12: "December", 0: "Unknown", 13: "Unknown", None: "Unknown"}
    assert evaluate_expression(spark, month_name("value"), names, "int") == names
    starts = {2: date(2020, 2, 1), 0: None, 13: None}
    assert (
        evaluate_expression(spark, month_start("2020", "value"), starts, "int")
        == starts
    )


def test_month_range_is_inclusive_and_requires_first_of_month():
    assert len(MonthRange(date(2020, 1, 1), date(2024, 7, 1))) == 55
    with pytest.raises(ValueError):
        MonthRange(date(2020, 1, 2), date(2024, 7, 1))


def test_normalize_key_uppercases_and_trims_only_outer_whitespace(spark):
    expected = {
        f"{WHITE_SPACE}Akwa  Ibom{WHITE_SPACE}": "AKWA  IBOM",
        "\u200bọyo": "\u200bỌYO",
        WHITE_SPACE: "",
        None: None,
    }
    assert evaluate_expression(spark, normalize_key("value"), expected) == expected


@pytest.mark.parametrize("keep_signs", [False, True])
def test_clean_number_treats_dashes_as_zeros_or_signs(spark, keep_signs):
    expected_by_mode = {
        "1,234,567": (1234567, 1234567),
        "1,234.99": (1234, 1234),
        "\xa075.\n": (75, 75),
        "1e3": (1000, 1000),
        ".5E+1": (5, 5),
        "-500": (500, -500),
        "-1,234.5": (1234, -1234),
        "1-2": (102, 0),
        "1e-05": (100000, 0),
        "0." + "9" * 60: (0, 0),
        "0" * 50 + "12": (12, 12),
        "0." + "0" * 400 + "7e402": (70, 70),
        "4" + "0" * 400 + "e-399": (0, 40),
        "9223372036854775807.9": (2**63 - 1, 2**63 - 1),
        "-9223372036854775808": (0, -(2**63)),
    }
    zero_cells = [
        "-",
        "--",
        "",
        None,
        "nan",
        "inf",
        "(500)",
        "N500",
        "#REF!",
        "- 5",
        "12d",
        "1e30",
    ]
    zero_cells += [
        ".",
        "+",
        "e3",
        "1e",
        "\x015",
        "\uff15",
        "1_000",
        "1e" + "9" * 400,
        "9" * 19,
    ]
    expected = {cell: values[keep_signs] for cell, values in expected_by_mode.items()}
    expected |= dict.fromkeys(zero_cells, 0)
    assert (
        evaluate_expression(spark, clean_number("value", keep_signs), expected)
        == expected
    )


def expected_integer_part(cell):
    text = cell.replace(",", "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    integer_part = int(Decimal(text))
    return integer_part if -(2**63) <= integer_part < 2**63 else None


NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?[0-9,]{0,22}\.?[0-9]{0,22}([eE][+-]?[0-9]{1,2})?[ x]?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(cells=st.lists(NUMERIC_STRINGS, min_size=25, max_size=25))
def test_parse_number_matches_exact_decimal_arithmetic(spark, cells):
    expected = {cell: expected_integer_part(cell) for cell in cells}
    assert (
        evaluate_expression(spark, parse_number("value", keep_signs=True), cells)
        == expected
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(amounts=st.lists(st.integers(0, 2**63 - 1), min_size=25))
def test_format_amount_and_clean_number_round_trip(spark, amounts):
    df = make_df(spark, [(amount,) for amount in amounts], "amount bigint")
    cleaned_df = df.withColumn("text", format_amount("amount")).select(
        clean_number("text")
    )
    assert [row[0] for row in cleaned_df.collect()] == amounts


def test_exact_sum_and_format_amount_support_totals_beyond_64_bits(spark):
    df = make_df(spark, [(2**63 - 1,)] * 3, "amount bigint").agg(
        exact_sum("amount", "total")
    )
    total = 3 * (2**63 - 1)
    assert tuple(df.select("total", format_amount("total")).first()) == (
        total,
        f"{total:,}",
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(amounts=st.lists(st.none() | st.integers(-(2**63), 2**63 - 1)))
def test_exact_sum_handles_mixed_signs_and_returns_null_without_values(spark, amounts):
    df = make_df(spark, [(amount, amount) for amount in amounts], "a bigint, b bigint")
    non_null = [amount for amount in amounts if amount is not None]
    expected = (sum(non_null), 2 * sum(non_null)) if non_null else (None, None)
    assert (
        df.agg(exact_sum("a", "one"), exact_sum(["a", "b"], "both")).first() == expected
    )


def test_text_literal_preserves_special_characters(spark):
    text = "Contractors' \\n Debt {x} 100%\n"
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text
