"""State rankings, inequality measures and per-unit allocations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.cells import sum_gross_per_cell
from tallyloom.operators.ranking import add_ranks
from tallyloom.operators.skew import skew_join
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN, NEUTRAL_INCOME_COLUMNS
from tallyloom.workspace import materialize


def derivation_ranking(income: DataFrame) -> DataFrame:
    """Rank states by oil derivation received, with its share of the pool and of their gross."""
    paid_month = "if(oil_derivation != 0, disbursement_date, NULL)"
    state_totals = income.groupBy("state").agg(
        exact_sum("oil_derivation", "derivation"),
        exact_sum(GROSS_COLUMN, "gross"),
        expr(f"count(DISTINCT {paid_month}) AS months_paid"),
    )
    recipients = materialize(state_totals.filter("derivation > 0"), "derivation")
    return (
        add_ranks(recipients, {"derivation_rank": "derivation"}, "state")
        .withColumn("pool", recipients.selectExpr("sum(derivation)").scalar())
        .selectExpr(
            "state",
            "derivation",
            "derivation_rank",
            "double(derivation) / pool AS pool_share",
            "try_divide(double(derivation), gross) AS share_of_gross",
            "months_paid",
        )
    )


def neutral_allocation(income: DataFrame) -> DataFrame:
    """Rank states by statutory plus VAT income and by gross, which oil derivation inflates."""
    state_totals = income.groupBy("state").agg(
        exact_sum(NEUTRAL_INCOME_COLUMNS, "neutral"), exact_sum(GROSS_COLUMN, "gross")
    )
    rank_columns = {"neutral_rank": "neutral", "gross_rank": "gross"}
    return add_ranks(
        materialize(state_totals, "state-totals"), rank_columns, "state"
    ).selectExpr(
        "state",
        "neutral",
        "gross",
        *rank_columns,
        "neutral_rank - gross_rank AS rank_shift",
    )


def rank_states_by_month(income: DataFrame) -> DataFrame:
    """Rank states within each month, with their pool share and month-over-month rank change."""
    monthly_gross = materialize(sum_gross_per_cell(income), "cells")
    monthly_pools = monthly_gross.groupBy("disbursement_date").agg(
        expr("sum(gross) AS pool")
    )
    state_window = "OVER (PARTITION BY state ORDER BY disbursement_date)"
    return (
        add_ranks(
            monthly_gross,
            {"month_rank": "gross"},
            "state",
            within=["disbursement_date"],
        )
        .join(broadcast(monthly_pools), "disbursement_date")
        .selectExpr(
            *CELL_KEY,
            "gross",
            "month_rank",
            "try_divide(double(gross), pool) AS pool_share",
            f"""CASE WHEN lag(disbursement_date) {state_window} = add_months(disbursement_date, -1)
                     THEN lag(month_rank) {state_window} - month_rank END AS places_gained""",
        )
    )


def compute_allocation_inequality(income: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient across states for ``gross`` and ``neutral`` income.

    The gap between the two shows how much inequality comes from derivation and the minor funds.
    The sum of pairwise differences is derived from each state's ascending and descending rank.
    """
    yearly_amounts = materialize(
        income.groupBy("state", "year")
        .agg(
            exact_sum(GROSS_COLUMN, "gross"),
            exact_sum(NEUTRAL_INCOME_COLUMNS, "neutral"),
        )
        .unpivot(["state", "year"], ["gross", "neutral"], "measure", "amount"),
        "yearly-amounts",
    )
    rank_columns = {"from_top": "amount", "from_bottom": "-amount"}
    pairwise_diff_sum = "double(sum(amount * (from_bottom - from_top)))"
    return (
        add_ranks(yearly_amounts, rank_columns, "state", within=["year", "measure"])
        .groupBy("year", "measure")
        .agg(
            expr("count(*) AS states"),
            expr("sum(amount) AS total"),
            expr(f"try_divide({pairwise_diff_sum}, count(*) * sum(amount)) AS gini"),
        )
    )


def per_unit_allocation(income: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each row's gross per local government and per capita; null if the divisor is unknown."""
    return skew_join(
        income, members.select("state", "population"), ["state"], "left"
    ).selectExpr(
        *CELL_KEY,
        "source_file",
        "lg_count",
        GROSS_COLUMN,
        f"if(lg_count > 0, {GROSS_COLUMN} / lg_count, NULL) AS gross_per_lg",
        f"if(population > 0, {GROSS_COLUMN} / population, NULL) AS gross_per_person",
    )
