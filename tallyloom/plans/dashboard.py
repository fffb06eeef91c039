"""Build the dashboard's star schema: a state-month fact table, calendar and state dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyloom.analytics.prices import convert_currency, deflate
from tallyloom.functions.dates import fiscal_parts, month_name
from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.terms import assign_period, date_sequence_sql, get_year_range
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN, NEUTRAL_INCOME_COLUMNS
from tallyloom.sinks.parquet import save_table
from tallyloom.workspace import materialize, scratch_scope


def build_calendar(
    income: DataFrame, holidays: DataFrame, terms: DataFrame
) -> DataFrame:
    """Build a daily calendar for the income years, with fiscal periods, holidays and president."""
    years = get_year_range(income)
    dates = income.sparkSession.sql(
        f"SELECT explode({date_sequence_sql(years, 'DAY')}) AS calendar_date"
    )
    holidays_by_date = holidays.groupBy(expr("holiday_date AS calendar_date")).agg(
        expr("sort_array(collect_set(holiday_name)) AS names")
    )
    fiscal_columns = fiscal_parts("calendar_date")
    return (
        assign_period(dates, terms, years, "calendar_date", "DAY")
        .join(holidays_by_date, "calendar_date", "left")
        .withColumns(
            {"month_name": month_name("month(calendar_date)"), **fiscal_columns}
        )
        .selectExpr(
            "calendar_date",
            "year(calendar_date) AS year",
            "month(calendar_date) AS month_number",
            "month_name",
            "weekday(calendar_date) + 1 AS weekday",
            *fiscal_columns,
            "names IS NOT NULL AS is_holiday",
            "if(size(names) > 0, array_join(names, '; '), NULL) AS holiday_names",
            "president",
        )
    )


def build_state_dimension(members: DataFrame, income: DataFrame) -> DataFrame:
    """Return one row per state that is listed or has income, so no income row is orphaned."""
    income_date_ranges = income.groupBy("state").agg(
        expr("min(disbursement_date) AS first_month"),
        expr("max(disbursement_date) AS last_month"),
    )
    return (
        members.withColumn("listed", lit(True))
        .join(income_date_ranges, "state", "full")
        .selectExpr(
            "state",
            "coalesce(listed, false) AS listed",
            "zone",
            "oil_status IN ('Yes', 'Marginal') AS oil_producing",
            "lg_count",
            "first_month",
            "last_month",
        )
    )


def check_dimension(fact_keys: DataFrame, dimension_keys: DataFrame) -> None:
    """Raise ``ValueError`` unless every key has exactly one row in the dimension."""
    violation = (
        fact_keys.withColumn("matches", lit(0))
        .union(dimension_keys.withColumn("matches", lit(1)))
        .groupBy(*fact_keys.columns)
        .agg(expr("sum(matches) AS matches"))
        .filter("matches != 1")
        .first()
    )
    if violation:
        raise ValueError(
            f"a key does not have exactly one dimension row: {violation.asDict()}"
        )


@scratch_scope()
def refresh_dashboard_tables(
    folder: str,
    income: DataFrame,
    members: DataFrame,
    price_index: DataFrame,
    exchange_rates: DataFrame,
    holidays: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Overwrite ``calendar``, ``states`` and ``state_months`` in ``folder``; return the last."""
    measures = {
        "gross": GROSS_COLUMN,
        "derivation": "oil_derivation",
        "neutral": NEUTRAL_INCOME_COLUMNS,
    }
    monthly_totals = income.groupBy(*CELL_KEY, "year").agg(
        *(exact_sum(cols, name) for name, cols in measures.items())
    )
    monthly_totals = materialize(monthly_totals, "cells")
    calendar = save_table(
        build_calendar(monthly_totals, holidays, terms), f"{folder}/calendar"
    )
    states = save_table(
        build_state_dimension(members, monthly_totals), f"{folder}/states"
    )
    check_dimension(
        monthly_totals.select("disbursement_date"), calendar.select("calendar_date")
    )
    check_dimension(monthly_totals.select("state"), states.select("state"))

    date_lookup = calendar.selectExpr(
        "calendar_date AS disbursement_date", "fiscal_year", "president"
    )
    state_months = (
        convert_currency(monthly_totals, exchange_rates)
        .transform(deflate, price_index)
        .join(date_lookup, "disbursement_date", "left")
        .join(states, "state", "left")
        .selectExpr(
            *CELL_KEY,
            "fiscal_year",
            "president",
            "zone",
            "oil_producing",
            "gross",
            "derivation",
            "neutral",
            "real_gross",
            "dollar_gross",
            "if(lg_count > 0, double(gross) / lg_count, NULL) AS gross_per_lg",
        )
    )
    return save_table(state_months, f"{folder}/state_months")
