"""Look up the administration in office on a given date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr


def get_year_range(df: DataFrame) -> range:
    """Return the range from the minimum to the maximum ``year`` in ``df``, inclusive."""
    min_year, max_year = df.selectExpr("min(year)", "max(year)").first()
    return range(0) if min_year is None else range(min_year, max_year + 1)


def date_sequence_sql(years: Sequence[int], unit: str) -> str:
    """Return SQL for an array of dates spanning ``years`` at ``DAY`` or ``MONTH`` intervals."""
    if not years:
        return "CAST(array() AS ARRAY<DATE>)"
    start_date = f"make_date({min(years)}, 1, 1)"
    end_date = f"make_date({max(years)}, 12, 31)"
    return f"sequence({start_date}, {end_date}, INTERVAL 1 {unit})"


def assign_period(
    df: DataFrame,
    terms: DataFrame,
    years: Sequence[int],
    date_col: str = "disbursement_date",
    unit: str = "MONTH",
) -> DataFrame:
    """Add the ``president`` in office on ``date_col``, a month start or day within ``years``.

    ``valid_from`` is inclusive, ``valid_to`` is exclusive, and a null bound is open-ended. If terms
    overlap, the name that sorts first is used. If no term applies, the president is null.

    Terms are first expanded to one row per date. This replaces a range join with a broadcast hash
    join whose build side has at most one row per date, regardless of the number of terms.
    """
    president_by_date = (
        terms.selectExpr(
            "*", f"explode({date_sequence_sql(years, unit)}) AS {date_col}"
        )
        .filter(f"(valid_from IS NULL OR valid_from <= {date_col})")
        .filter(f"(valid_to IS NULL OR {date_col} < valid_to)")
        .groupBy(date_col)
        .agg(expr("min(president) AS president"))
    )
    return df.join(broadcast(president_by_date), date_col, "left")
