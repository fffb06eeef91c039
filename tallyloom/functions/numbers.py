"""Parse, sum and format amounts without converting them to floating point.

These functions accept a column name or any SQL expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tallyloom.functions.sql import let

_PLAIN_NUMBER_PATTERN = r"r'^ *+[0-9]++(\.[0-9]*+)? *+\z'"
_GENERAL_NUMBER_PATTERN = (
    r"r'^\p{IsWhite_Space}*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)"
    r"(?:[eE]([+-]?[0-9]++))?\p{IsWhite_Space}*+\z'"
)
_BIGINT_DIGITS = 19


def parse_number(cell: str, keep_signs: bool = False) -> Column:
    """Parse the integer part of a cell, returning null if it is non-numeric or overflows a bigint.

    Commas are ignored. Reports use a dash for zero, so every dash is replaced with the digit 0,
    which also turns ``-500`` into 500 and ``1-2`` into 102. With ``keep_signs``, a dash is treated
    as a minus sign.
    """
    text = f"replace({cell}, ',', '')"
    if not keep_signs:
        text = f"replace({text}, '-', '0')"
    # Wrap the rare general case in a lambda to exclude it from codegen. Otherwise the generated
    # code for all of a sheet's columns would be too large for the JVM to compile.
    return expr(
        f"""CASE WHEN {text} RLIKE {_PLAIN_NUMBER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
                 ELSE {let("numeral", text, _extract_integer_part("numeral"))} END"""
    )


def _extract_integer_part(text: str) -> str:
    """Build SQL that applies the exponent and truncates to an integer, for any number of digits."""
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, {_GENERAL_NUMBER_PATTERN}, {group})"
        for group in (1, 2, 3, 4)
    )
    decimal_position = (
        f"length({integer_part}) + coalesce(double(nullif({exponent}, '')), 0)"
    )
    width = f"int(greatest(0, least({decimal_position}, length({text}) + {_BIGINT_DIGITS})))"
    digits = f"{sign} || '0' || rpad({integer_part} || {fraction}, {width}, '0')"
    return f"CASE WHEN {text} RLIKE {_GENERAL_NUMBER_PATTERN} THEN try_cast({digits} AS BIGINT) END"


def clean_number(cell: str, keep_signs: bool = False) -> Column:
    """Parse a cell as an amount for loading, defaulting to 0 if it has no valid number."""
    return coalesce(parse_number(cell, keep_signs), lit(0))


def exact_sum(amounts: str | Sequence[str], alias: str) -> Column:
    """Sum one or more bigint amounts across rows into a ``decimal(38,0)`` named ``alias``.

    Decimal addition at this precision allocates on every row. To avoid that, each 16-bit chunk is
    summed as a bigint, which is safe for 10^14 rows, and the partial sums are combined once per group.
    """
    partial_sums = []
    for amount in [amounts] if isinstance(amounts, str) else amounts:
        partial_sums += [
            f"sum((bigint({amount}) >> {shift}) & 65535) * {1 << shift}BD"
            for shift in (0, 16, 32)
        ]
        partial_sums.append(f"sum(bigint({amount}) >> 48) * {1 << 48}BD")
    return expr(f"CAST({' + '.join(partial_sums)} AS DECIMAL(38, 0)) AS {alias}")


def exact_row_sum(*amounts: str) -> str:
    """Build SQL for a row-wise sum of amounts. The total may exceed 64 bits."""
    return (
        "("
        + " + ".join(f"CAST({amount} AS DECIMAL(38, 0))" for amount in amounts)
        + ")"
    )


def doubled_median(sorted_array: str) -> str:
    """Build SQL for twice the median of a sorted array, by adding its lower and upper medians."""
    low = f"int((size({sorted_array}) - 1) / 2)"
    high = f"int(size({sorted_array}) / 2)"
    return f"(get({sorted_array}, {low}) + get({sorted_array}, {high}))"


def format_amount(amount: str) -> Column:
    """Format an amount with thousands separators and no decimals, like ``1,234,567``."""
    return expr(f"format_number({amount}, 0)")
