"""Time-series queries on revenue allocations."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analytics import history, trends
from tallyloom.queries.fragments import CELLS_SQL, label
from tallyloom.sinks.parquet import save_table
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import create_scratch_folder


def cumulative_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly running total of gross receipts since January 2020."""
    return trends.cumulative_receipts(read_table(spark, data_dir, "monthly_income"))


CUMULATIVE_RECEIPTS_SQL = f"""
SELECT *, sum(gross) OVER (PARTITION BY state ORDER BY disbursement_date) AS cumulative_gross
FROM ({CELLS_SQL}) WHERE disbursement_date >= DATE '2020-01-01'
"""


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare administrations by their average monthly distribution."""
    return trends.compare_periods(read_table(spark, data_dir, "monthly_income"))


COMPARE_PERIODS_SQL = """
WITH terms AS (
    SELECT president, min(disbursement_date) AS first_month, max(disbursement_date) AS last_month,
           count(DISTINCT disbursement_date) AS months,
           sum(total_gross_amount)::DECIMAL(38, 0) AS total,
           total::DOUBLE / months AS average_per_month
    FROM monthly_income GROUP BY president
)
SELECT *, average_per_month
          / nullif(lag(average_per_month) OVER (ORDER BY first_month, president), 0) - 1 AS change
FROM terms
"""


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in the average monthly distribution."""
    return trends.yearly_growth(read_table(spark, data_dir, "monthly_income"))


YEARLY_GROWTH_SQL = """
WITH years AS (
    SELECT year, count(DISTINCT month_number) AS months,
           sum(total_gross_amount)::DECIMAL(38, 0) AS total,
           total::DOUBLE / months AS average_per_month
    FROM monthly_income GROUP BY year
)
SELECT this.*, this.average_per_month / nullif(earlier.average_per_month, 0) - 1 AS growth
FROM years this LEFT JOIN years earlier ON earlier.year = this.year - 1
"""


def fiscal_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each state's receipts by fiscal year (April to March), pivoted by quarter."""
    return trends.compute_fiscal_year_totals(
        read_table(spark, data_dir, "monthly_income")
    )


FISCAL_YEAR_TOTALS_SQL = """
SELECT state, if(month_number < 4, year - 1, year) AS fiscal_year,
       sum(amount) FILTER (month_number IN (4, 5, 6)) AS q1,
       sum(amount) FILTER (month_number IN (7, 8, 9)) AS q2,
       sum(amount) FILTER (month_number IN (10, 11, 12)) AS q3,
       sum(amount) FILTER (month_number IN (1, 2, 3)) AS q4,
       sum(amount) AS gross, count(DISTINCT disbursement_date) AS months, months = 12 AS complete
FROM (SELECT *, total_gross_amount::DECIMAL(38, 0) AS amount FROM monthly_income)
GROUP BY state, fiscal_year
"""


def time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prior-month, prior-year, YTD and trailing 12-month metrics per state and month."""
    return trends.compute_period_metrics(read_table(spark, data_dir, "monthly_income"))


TIME_INTELLIGENCE_SQL = f"""
WITH cells AS ({CELLS_SQL}), looking_back AS (
    SELECT cell.*, past.gross AS amount,
           datediff('month', past.disbursement_date, cell.disbursement_date) AS age
    FROM cells cell JOIN cells past USING (state) WHERE age BETWEEN 0 AND 12
)
SELECT state, disbursement_date, gross,
       sum(amount) FILTER (age = 1) AS previous_month,
       sum(amount) FILTER (age = 12) AS previous_year,
       gross::DOUBLE / nullif(previous_year, 0) - 1 AS year_growth,
       sum(amount) FILTER (age < month(disbursement_date)) AS year_to_date,
       sum(amount) FILTER (age < 12) AS trailing_year,
       count(*) FILTER (age < 12) AS trailing_months
FROM looking_back GROUP BY state, disbursement_date, gross
"""

_YEARS_FROM_BOTH_SOURCES_SQL = f"""
WITH entries AS (
    SELECT state, year, arg_max(amount, entry_id) AS history_amount
    FROM annual_history JOIN beneficiaries ON upper(state) = {label("beneficiary")}
    WHERE amount IS NOT NULL AND year BETWEEN 1999 AND 2024 GROUP BY ALL
), totals AS (
    SELECT state, year, sum(total_gross_amount)::DECIMAL(38, 0) AS monthly_gross,
           count(DISTINCT month_number) AS months
    FROM monthly_income GROUP BY ALL
)
SELECT * FROM entries FULL JOIN totals USING (state, year)
"""


def merge_annual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an annual series per state from 1999 on, preferring monthly data to manual totals."""
    tables = read_tables(
        spark, data_dir, "monthly_income", "annual_history", "beneficiaries"
    )
    return save_table(
        history.merge_annual_history(*tables),
        create_scratch_folder(spark, "yearly-series"),
    )


MERGE_ANNUAL_HISTORY_SQL = f"""
SELECT state, year, if(months > 0, 'monthly', 'history') AS origin,
       if(months > 0, monthly_gross, history_amount) AS gross, months
FROM ({_YEARS_FROM_BOTH_SOURCES_SQL})
"""


def reconcile_annual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manually maintained annual totals with the monthly table for overlapping years."""
    tables = read_tables(
        spark, data_dir, "monthly_income", "annual_history", "beneficiaries"
    )
    return history.reconcile_annual_history(*tables)


RECONCILE_ANNUAL_HISTORY_SQL = f"""
SELECT *, monthly_gross - history_amount AS difference,
       100 * abs(difference) <= abs(history_amount::HUGEINT) AS agrees
FROM ({_YEARS_FROM_BOTH_SOURCES_SQL}) WHERE difference IS NOT NULL
"""
