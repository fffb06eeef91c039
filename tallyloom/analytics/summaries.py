"""Post-load acceptance checks and summary statistics for the published table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyloom.functions.dates import count_distinct_months
from tallyloom.functions.numbers import exact_sum, format_amount
from tallyloom.schemas import GROSS_COLUMN

_ACCEPTANCE_CHECKS_SQL = """
WITH per_state AS (
    SELECT year, state, count(*) AS row_count, bit_or(shiftleft(1, month_number)) AS month_bits,
           sum(CAST(total_gross_amount AS DECIMAL(38, 0))) AS gross
    FROM IDENTIFIER(:table)
    GROUP BY year, state
)
SELECT year,
       bigint(bit_count(bit_or(month_bits))) AS months_loaded,
       sum(row_count) AS total_rows,
       count(*) AS states,
       (SELECT count(*) FROM {members}) - count(listed.state) AS states_absent,
       sum(gross) AS total_allocated,
       min(struct(-gross, per_state.state)).state AS top_state
FROM per_state LEFT JOIN {members} AS listed ON listed.state = per_state.state
GROUP BY year
ORDER BY year
"""


def run_acceptance_checks(table_name: str, members: DataFrame) -> DataFrame:
    """Return yearly counts of months, rows and present/missing states, the total and the top state."""
    return members.sparkSession.sql(
        _ACCEPTANCE_CHECKS_SQL, {"table": table_name}, members=members
    )


def summarize_table(income: DataFrame) -> DataFrame:
    """Return a single row with the row count, date range and exact distinct state count."""
    return income.selectExpr(
        "count(*) AS total_rows",
        "min(disbursement_date) AS first_date",
        "max(disbursement_date) AS last_date",
        "count(DISTINCT state) AS states",
    )


def yearly_summary(income: DataFrame) -> DataFrame:
    """Return the month count, row count and total allocation per year."""
    return (
        income.groupBy("year")
        .agg(
            expr(f"{count_distinct_months('month_number')} AS months_loaded"),
            expr("count(*) AS total_rows"),
            exact_sum(GROSS_COLUMN, "total_allocated"),
        )
        .withColumn("total_allocated_text", format_amount("total_allocated"))
        .orderBy("year")
    )


def distinct_entities(income: DataFrame) -> DataFrame:
    """Return the distinct states, sorted by name."""
    return income.select("state").distinct().orderBy("state")


def entity_coverage(income: DataFrame) -> DataFrame:
    """Count rows (``months_of_data``) and distinct months per state; duplicates make them differ."""
    return (
        income.groupBy("state", "year")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{count_distinct_months('month_number')} AS months"),
        )
        .groupBy("state")
        .agg(
            expr("sum(row_count) AS months_of_data"),
            expr("sum(months) AS distinct_months"),
        )
        .orderBy("state")
    )


def top_entities(income: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total allocation, breaking ties by ascending name."""
    return (
        income.groupBy("state")
        .agg(exact_sum(GROSS_COLUMN, "total_allocation"))
        .orderBy(desc("total_allocation"), "state")
        .limit(k)
        .selectExpr(
            "row_number() OVER (ORDER BY total_allocation DESC, state) AS position", "*"
        )
        .withColumn("total_allocation_text", format_amount("total_allocation"))
    )
