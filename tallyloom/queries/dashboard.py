"""Queries that write the dashboard tables and return the persisted results."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import dashboard
from tallyloom.queries.fragments import president_on_date_sql
from tallyloom.queries.prices import CONVERT_CURRENCY_SQL, DEFLATE_SQL
from tallyloom.sinks.parquet import save_table
from tallyloom.sources.tables import read_tables
from tallyloom.workspace import create_scratch_folder


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with an April fiscal year, holidays and administrations."""
    tables = read_tables(
        spark, data_dir, "monthly_income", "holidays", "administrations"
    )
    return save_table(
        dashboard.build_calendar(*tables), create_scratch_folder(spark, "calendar")
    )


BUILD_CALENDAR_SQL = f"""
WITH days AS (
    SELECT unnest(range(make_date(min(year), 1, 1), make_date(max(year) + 1, 1, 1),
                        INTERVAL 1 DAY))::DATE AS calendar_date
    FROM monthly_income
), days_off AS (
    SELECT holiday_date, string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS names
    FROM holidays GROUP BY ALL
)
SELECT calendar_date, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month_number,
       monthname(calendar_date) AS month_name, isodow(calendar_date)::INT AS weekday,
       if(month_number < 4, year - 1, year) AS fiscal_year,
       (month_number + 8) % 12 // 3 + 1 AS fiscal_quarter,
       (month_number + 8) % 12 + 1 AS fiscal_month,
       holiday_date IS NOT NULL AS is_holiday, names AS holiday_names,
       {president_on_date_sql("calendar_date")} AS president
FROM days LEFT JOIN days_off ON holiday_date = calendar_date
"""


def build_state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension from every state in the beneficiaries or income table."""
    tables = read_tables(spark, data_dir, "beneficiaries", "monthly_income")
    return save_table(
        dashboard.build_state_dimension(*tables), create_scratch_folder(spark, "states")
    )


BUILD_STATE_DIMENSION_SQL = """
SELECT state, oil_status IS NOT NULL AS listed, zone,
       oil_status IN ('Yes', 'Marginal') AS oil_producing, beneficiaries.lg_count,
       min(disbursement_date) AS first_month, max(disbursement_date) AS last_month
FROM beneficiaries FULL JOIN monthly_income USING (state) GROUP BY ALL
"""


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state-month fact table (nominal, real and dollar measures) and its dimensions."""
    tables = read_tables(
        spark,
        data_dir,
        "monthly_income",
        "beneficiaries",
        "price_index",
        "exchange_rates",
        "holidays",
        "administrations",
    )
    return dashboard.refresh_dashboard_tables(
        create_scratch_folder(spark, "dashboard"), *tables
    )


REFRESH_DASHBOARD_TABLES_SQL = f"""
WITH parts AS (
    SELECT state, disbursement_date, sum(oil_derivation)::DECIMAL(38, 0) AS derivation,
           (sum(statutory_allocation) + sum(gross_vat_allocation))::DECIMAL(38, 0) AS neutral
    FROM monthly_income GROUP BY ALL
)
SELECT state, disbursement_date, fiscal_year, president, zone, oil_producing, gross, derivation,
       neutral, real_gross, dollar_gross,
       CASE WHEN lg_count > 0 THEN gross::DOUBLE / lg_count END AS gross_per_lg
FROM parts
JOIN ({DEFLATE_SQL}) USING (state, disbursement_date)
JOIN ({CONVERT_CURRENCY_SQL}) USING (state, disbursement_date, gross)
JOIN ({BUILD_STATE_DIMENSION_SQL}) USING (state)
JOIN ({BUILD_CALENDAR_SQL}) ON calendar_date = disbursement_date
"""
