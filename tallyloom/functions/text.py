"""Helpers for trimming and normalizing user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring_index, upper

# The characters with the Unicode property White_Space. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and export tools. Matching is exact.
MISSING_VALUE_MARKERS = frozenset(
    "|#N/A|#N/A N/A|#NA|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN|NaN|-NaN|nan|-nan|<NA>|N/A|n/a|NA|NULL|null"
    "|None".split("|")
)


def strip_ws(text: Column | str) -> Column:
    """Trim all Unicode whitespace, including tabs and non-breaking spaces, from both ends."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_key(name: Column | str) -> Column:
    """Trim and uppercase a name for use as a lookup key, preserving inner spaces and accents."""
    return upper(strip_ws(name))


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)
