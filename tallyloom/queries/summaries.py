"""Queries that compute summary statistics for the published table."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analytics import sketches, summaries
from tallyloom.queries.fragments import COMPONENT_LIST
from tallyloom.sources.tables import read_table, read_tables


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table's row count, date range and distinct state count."""
    return summaries.summarize_table(read_table(spark, data_dir, "monthly_income"))


TABLE_SUMMARY_SQL = """
SELECT count(*) AS total_rows, min(disbursement_date) AS first_date,
       max(disbursement_date) AS last_date, count(DISTINCT state) AS states
FROM monthly_income
"""


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month count, row count and total allocation per year."""
    return summaries.yearly_summary(read_table(spark, data_dir, "monthly_income"))


YEARLY_SUMMARY_SQL = """
SELECT year, count(DISTINCT month_number) AS months_loaded, count(*) AS total_rows,
       sum(total_gross_amount)::DECIMAL(38, 0) AS total_allocated,
       format('{:,}', sum(total_gross_amount)) AS total_allocated_text
FROM monthly_income GROUP BY year ORDER BY year
"""


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states in the published table."""
    return summaries.distinct_entities(read_table(spark, data_dir, "monthly_income"))


DISTINCT_ENTITIES_SQL = "SELECT DISTINCT state FROM monthly_income ORDER BY state"


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct months per state; a difference indicates duplicates."""
    return summaries.entity_coverage(read_table(spark, data_dir, "monthly_income"))


ENTITY_COVERAGE_SQL = """
SELECT state, count(*) AS months_of_data, count(DISTINCT disbursement_date) AS distinct_months
FROM monthly_income GROUP BY state ORDER BY state
"""


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total allocation."""
    return summaries.top_entities(read_table(spark, data_dir, "monthly_income"))


TOP_ENTITIES_SQL = """
SELECT row_number() OVER (ORDER BY total DESC, state)::INT AS position, state,
       total::DECIMAL(38, 0) AS total_allocation, format('{:,}', total) AS total_allocation_text
FROM (SELECT state, sum(total_gross_amount) AS total FROM monthly_income GROUP BY state)
QUALIFY position <= 5 ORDER BY position
"""


def approx_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct states receive each revenue type per month, year and overall."""
    return sketches.approx_state_coverage(read_table(spark, data_dir, "monthly_income"))


EXACT_STATE_COVERAGE_SQL = f"""
SELECT revenue_type, period, count(*) AS paid_rows, count(DISTINCT state) AS states
FROM (SELECT *, unnest([strftime(disbursement_date, '%Y-%m'), year::TEXT, 'all']) AS period
      FROM monthly_income UNPIVOT (amount FOR revenue_type IN ({COMPONENT_LIST})))
WHERE amount > 0 GROUP BY ALL
"""


def approx_allocation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of monthly payments per zone and year."""
    tables = read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    return sketches.approx_allocation_quantiles(*tables)
