"""Convert nominal amounts to constant prices and to dollars.

The price index and exchange rates are reduced to one row per month before being broadcast, so
their size is bounded by the number of months regardless of how many revisions exist.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, least

from tallyloom.functions.numbers import exact_sum
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN


def deflate(
    cells: DataFrame, price_index: DataFrame, base: date = date(2020, 1, 1)
) -> DataFrame:
    """Add each month's latest valid ``cpi`` and ``real_gross`` in ``base`` month prices.

    Missing index values are not interpolated, so ``real_gross`` is null for those months.
    """
    monthly_cpi = (
        price_index.filter("cpi > 0")
        .groupBy(expr("index_month AS disbursement_date"))
        .agg(expr("max(struct(published_at, cpi)).cpi AS cpi"))
    )
    base_cpi = monthly_cpi.selectExpr(
        f"max(if(disbursement_date = DATE'{base}', double(cpi), NULL))"
    )
    return (
        cells.join(broadcast(monthly_cpi), "disbursement_date", "left")
        .withColumn("base_cpi", base_cpi.scalar())
        .selectExpr(
            *cells.columns, "cpi", "double(gross) * base_cpi / cpi AS real_gross"
        )
    )


def convert_currency(cells: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add the latest valid ``rate`` as of the first day of each month, and ``dollar_gross``."""
    # Assign each quote to the first month start on or after its effective date, then forward-fill.
    quotes = (
        exchange_rates.filter("rate > 0")
        .groupBy(expr("date_add(last_day(date_sub(effective_date, 1)), 1) AS since"))
        .agg(
            expr(
                "max(struct(effective_date AS rate_date, published_at, rate)) AS quote"
            )
        )
    )
    valid_until = (
        "coalesce(add_months(lead(since) OVER (ORDER BY since), -1), since) AS until"
    )
    monthly_rates = quotes.selectExpr("*", valid_until).selectExpr(
        "explode(sequence(since, until, INTERVAL 1 MONTH)) AS rate_month", "quote.*"
    )
    # Clamp the join key so that the last quote applies to all later months.
    rate_month = least("disbursement_date", quotes.selectExpr("max(since)").scalar())
    return (
        cells.withColumn("rate_month", rate_month)
        .join(broadcast(monthly_rates), "rate_month", "left")
        .selectExpr(
            *cells.columns, "rate_date", "rate", "double(gross) / rate AS dollar_gross"
        )
    )


def compare_administrations_in_real_terms(
    income: DataFrame, price_index: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Compute nominal, real and dollar monthly averages per state and president.

    ``real_ratio`` is the real average divided by that under the previous president.
    """
    previous_average = (
        "lag(real_average) OVER (PARTITION BY state ORDER BY first_month, president)"
    )
    return (
        income.groupBy(*CELL_KEY, "president")
        .agg(exact_sum(GROSS_COLUMN, "gross"))
        .transform(convert_currency, exchange_rates)
        .transform(deflate, price_index)
        .groupBy("state", "president")
        .agg(
            expr("min(disbursement_date) AS first_month"),
            expr("count(*) AS months"),
            expr("avg(double(gross)) AS nominal_average"),
            expr("avg(real_gross) AS real_average"),
            expr("avg(dollar_gross) AS dollar_average"),
        )
        .withColumn("real_ratio", expr(f"try_divide(real_average, {previous_average})"))
        .drop("first_month")
    )
