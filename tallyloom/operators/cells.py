"""Aggregate rows into cells, where a cell is one state in one month.

This is the first step of most analyses. Partial aggregation reduces a skewed state before the
shuffle, and the result has at most one row per state and month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.functions.numbers import exact_sum
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN


def sum_gross_per_cell(income_df: DataFrame) -> DataFrame:
    """Compute the exact ``gross`` of each cell, including duplicate rows."""
    return income_df.groupBy(*CELL_KEY).agg(exact_sum(GROSS_COLUMN, "gross"))


def editions(lines_df: DataFrame, total_col: str = GROSS_COLUMN) -> DataFrame:
    """Aggregate to one edition per cell and source file, with its ``lines`` count and ``gross``."""
    return lines_df.groupBy(*CELL_KEY, "source_path", "modified_at").agg(
        expr("count(*) AS lines"), exact_sum(total_col, "gross"), expr("1L AS editions")
    )


def latest_editions(candidates: DataFrame) -> DataFrame:
    """Return the most recently uploaded edition of each cell, breaking ties by greatest path.

    The output has the same schema as the input and sums the ``editions`` counts, so results for
    disjoint sets of files can be merged by applying this again, in any order.
    """
    return (
        candidates.groupBy(*CELL_KEY)
        .agg(
            expr("max(struct(modified_at, source_path, lines, gross)) AS latest"),
            expr("sum(editions) AS editions"),
        )
        .select(
            *CELL_KEY,
            "latest.source_path",
            "latest.modified_at",
            "latest.lines",
            "latest.gross",
            "editions",
        )
    )
