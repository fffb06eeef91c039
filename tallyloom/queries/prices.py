"""Queries that convert allocations to constant prices and to dollars."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analytics import prices
from tallyloom.operators.cells import sum_gross_per_cell
from tallyloom.queries.fragments import CELLS_SQL
from tallyloom.sources.tables import read_tables


def deflate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust allocations for inflation to January 2020 prices."""
    income_df, price_index_df = read_tables(
        spark, data_dir, "monthly_income", "price_index"
    )
    return prices.deflate(sum_gross_per_cell(income_df), price_index_df)


def _deflated_sql(amounts_sql: str) -> str:
    return f"""
    WITH latest AS (
        SELECT DISTINCT ON (index_month) * FROM price_index WHERE cpi > 0
        ORDER BY published_at DESC, cpi DESC
    )
    SELECT amounts.*, cpi,
           gross::DOUBLE * (SELECT cpi FROM latest WHERE index_month = '2020-01-01') / cpi
               AS real_gross
    FROM ({amounts_sql}) amounts LEFT JOIN latest ON index_month = disbursement_date"""


DEFLATE_SQL = _deflated_sql(CELLS_SQL)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert allocations to dollars at the official rate as of the disbursement date."""
    income_df, rates_df = read_tables(
        spark, data_dir, "monthly_income", "exchange_rates"
    )
    return prices.convert_currency(sum_gross_per_cell(income_df), rates_df)


def _converted_sql(amounts_sql: str) -> str:
    return f"""
    WITH daily AS (
        SELECT DISTINCT ON (effective_date) * FROM exchange_rates WHERE rate > 0
        ORDER BY published_at DESC, rate DESC
    )
    SELECT amounts.*, effective_date AS rate_date, rate, gross::DOUBLE / rate AS dollar_gross
    FROM ({amounts_sql}) amounts ASOF LEFT JOIN daily ON effective_date <= disbursement_date"""


CONVERT_CURRENCY_SQL = _converted_sql(CELLS_SQL)


def real_administration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's average real allocation between consecutive administrations."""
    tables = read_tables(
        spark, data_dir, "monthly_income", "price_index", "exchange_rates"
    )
    return prices.compare_administrations_in_real_terms(*tables)


_CELLS_BY_PRESIDENT_SQL = """
SELECT state, president, disbursement_date, sum(total_gross_amount) AS gross
FROM monthly_income GROUP BY ALL
"""
REAL_ADMINISTRATION_COMPARISON_SQL = f"""
SELECT state, president, count(*) AS months, avg(gross) AS nominal_average,
       avg(real_gross) AS real_average, avg(dollar_gross) AS dollar_average,
       avg(real_gross) / nullif(lag(avg(real_gross)) OVER succession, 0) AS real_ratio
FROM ({_deflated_sql(_converted_sql(_CELLS_BY_PRESIDENT_SQL))})
GROUP BY state, president
WINDOW succession AS (PARTITION BY state ORDER BY min(disbursement_date), president)
"""
