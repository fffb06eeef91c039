"""Helpers for parsing months from file names, calendar arithmetic and fiscal years."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    expr,
    find_in_set,
    lit,
    month,
    quarter,
    regexp_extract,
    substring,
    upper,
)

from tallyloom.functions.sql import string_array_literal

# English month names. File names may also use three-letter abbreviations or SEPT.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH_ABBREVIATIONS = [name[:3].upper() for name in MONTH_NAMES]
_MONTH_TOKENS = [*(name.upper() for name in MONTH_NAMES), "SEPT", *_MONTH_ABBREVIATIONS]

# Token delimiters in file names, and the punctuation allowed around a token.
_SEPARATOR = r"[\p{IsWhite_Space}_-]"
_PUNCTUATION = r"[.,;:()]*+"
_MONTH_PATTERN = rf"(?:^|{_SEPARATOR}){_PUNCTUATION}({'|'.join(_MONTH_TOKENS)}){_PUNCTUATION}(?:{_SEPARATOR}|\z)"

FISCAL_START_MONTH = 4


def parse_month_from_filename(file_name: Column | str) -> Column:
    """Return the number of the first month that appears as a whole token in a file name, or 0.

    The file extension is part of the last token, so ``2020 April.xlsx`` does not match.
    """
    month_token = regexp_extract(upper(file_name), _MONTH_PATTERN, 1)
    return find_in_set(
        substring(month_token, 1, 3), lit(",".join(_MONTH_ABBREVIATIONS))
    )


def month_name(month_number: str) -> Column:
    """Return the full English name for months 1 to 12, otherwise ``Unknown``."""
    return expr(
        f"coalesce(get({string_array_literal(MONTH_NAMES)}, {month_number} - 1), 'Unknown')"
    )


def month_start(year: str, month_number: str) -> Column:
    """Return the first day of the month, or null if the month number is invalid."""
    return expr(
        f"CASE WHEN {month_number} BETWEEN 1 AND 12 THEN make_date({year}, {month_number}, 1) END"
    )


def month_index(date_col: str) -> Column:
    """Return a sequential month index for range windows over calendar months."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def count_distinct_months(month_number: str) -> str:
    """Build SQL that counts a year's distinct months, using a bitmask to avoid a second shuffle."""
    return f"bigint(bit_count(bit_or(shiftleft(1, {month_number}))))"


def fiscal_parts(date_col: str) -> dict[str, Column]:
    """Return fiscal year, quarter and month columns. Fiscal years are labelled by start year."""
    shifted_date = add_months(date_col, 1 - FISCAL_START_MONTH)
    return {
        "fiscal_year": F.year(shifted_date),
        "fiscal_quarter": quarter(shifted_date),
        "fiscal_month": month(shifted_date),
    }


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months. ``first`` and ``last`` must be month start dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(f"not a span of months: {self.first} to {self.last}")

    def __len__(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    def contains(self, date_col: str) -> Column:
        return expr(f"{date_col} BETWEEN DATE'{self.first}' AND DATE'{self.last}'")

    def months(self) -> Column:
        """Return an array column of the month start dates in the range."""
        return expr(
            f"sequence(DATE'{self.first}', DATE'{self.last}', INTERVAL 1 MONTH)"
        )
