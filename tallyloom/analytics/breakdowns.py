"""Revenue breakdowns by state, zone, administration and revenue type.

Each breakdown pre-aggregates by state before any join, unpivot or rollup.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.members import attach_zone
from tallyloom.schemas import CELL_KEY, COMPONENT_COLUMNS, GROSS_COLUMN
from tallyloom.workspace import materialize


def revenue_breakdown(income: DataFrame) -> DataFrame:
    """Compute a cube of totals over state, president and revenue type.

    ``level`` is the grouping ID: bits 4, 2 and 1 mark the respective dimension as aggregated.
    """
    return (
        income.groupBy("state", "president")
        .agg(*(exact_sum(name, name) for name in COMPONENT_COLUMNS))
        .unpivot(
            ["state", "president"], list(COMPONENT_COLUMNS), "revenue_type", "amount"
        )
        .cube("state", "president", "revenue_type")
        .agg(F.expr("int(grouping_id()) AS level"), F.expr("sum(amount) AS amount"))
        .select("level", "state", "president", "revenue_type", "amount")
    )


def rollup_by_zone(income: DataFrame, members: DataFrame) -> DataFrame:
    """Roll up state, zone and grand totals, each with its ``share`` of the parent level."""
    state_totals = income.groupBy("state").agg(
        exact_sum(GROSS_COLUMN, "gross"), exact_sum("oil_derivation", "derivation")
    )
    rollup_totals = materialize(
        attach_zone(state_totals, members)
        .rollup("zone", "state")
        .agg(
            F.expr("decode(grouping_id(), 0, 'state', 1, 'zone', 'all') AS level"),
            F.expr("count(*) AS states"),
            F.expr("sum(gross) AS gross"),
            F.expr("sum(derivation) AS derivation"),
        ),
        "zone-totals",
    )
    zone_totals = rollup_totals.filter("level = 'zone'").selectExpr(
        "zone", "gross AS zone_gross"
    )
    parent_gross = (
        "CASE level WHEN 'state' THEN zone_gross WHEN 'zone' THEN all_gross END"
    )
    return (
        rollup_totals.join(zone_totals, "zone", "left")
        .withColumn(
            "all_gross", rollup_totals.filter("level = 'all'").select("gross").scalar()
        )
        .withColumn("share", F.expr(f"try_divide(double(gross), {parent_gross})"))
        .select("level", "zone", "state", "states", "gross", "derivation", "share")
    )


def compute_reform_impact(
    income: DataFrame,
    members: DataFrame,
    reform_date: date = date(2023, 6, 1),
    months: int = 12,
) -> DataFrame:
    """Compare each revenue type over equal periods before and after a reform, by oil status.

    The reform date itself belongs to the "after" period.
    """
    cutoff = f"DATE'{reform_date}'"
    period_filters = {
        "before": f"disbursement_date < {cutoff}",
        "after": f"disbursement_date >= {cutoff}",
    }
    amount_exprs = {
        f"{name}_{period}": f"if({condition}, {name}, 0)"
        for name in COMPONENT_COLUMNS
        for period, condition in period_filters.items()
    }
    status_totals = (
        income.filter(f"disbursement_date >= add_months({cutoff}, -{months:d})")
        .filter(f"disbursement_date < add_months({cutoff}, {months:d})")
        .groupBy("state")
        .agg(*(exact_sum(expr, name) for name, expr in amount_exprs.items()))
        .join(members.select("state", "oil_status"), "state", "left")
        .fillna({"oil_status": "Unlisted"})
        .groupBy("oil_status")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in amount_exprs))
    )
    stack_args = ", ".join(
        f"'{name}', {name}_before, {name}_after" for name in COMPONENT_COLUMNS
    )
    stack_expr = f"stack({len(COMPONENT_COLUMNS)}, {stack_args}) AS (revenue_type, amount_before, amount_after)"
    total_increase = "sum(increase) OVER (PARTITION BY oil_status)"
    return (
        status_totals.selectExpr("oil_status", stack_expr)
        .withColumn("increase", F.expr("amount_after - amount_before"))
        .selectExpr(
            "*",
            "try_divide(double(increase), amount_before) AS growth",
            f"try_divide(double(increase), {total_increase}) AS share_of_increase",
        )
    )


def split_vat_pool(
    income: DataFrame,
    members: DataFrame,
    equal_percent: int = 50,
    population_percent: int = 30,
) -> DataFrame:
    """Decompose each state's monthly VAT into equal, population and derivation components.

    Derivation is the residual: what the state received for the VAT collected there.
    ``derivation_share`` is its share of the portion the formula reserves for derivation. A month's
    pool includes only states in ``members`` with a known population and positive VAT. The
    broadcast side has one row per month.
    """
    populations = members.filter("population > 0").select("state", "population")
    monthly_vat = (
        income.groupBy(*CELL_KEY)
        .agg(exact_sum("gross_vat_allocation", "vat"))
        .filter("vat > 0")
    )
    eligible_vat = materialize(monthly_vat.join(populations, "state"), "vat")
    monthly_pools = eligible_vat.groupBy("disbursement_date").agg(
        F.expr("double(sum(vat)) AS pool"),
        F.expr("count(*) AS states"),
        exact_sum("population", "people"),
    )
    derivation_percent = 100 - equal_percent - population_percent
    return eligible_vat.join(broadcast(monthly_pools), "disbursement_date").selectExpr(
        *CELL_KEY,
        "vat",
        f"{equal_percent / 100}D * pool / states AS equal_part",
        f"{population_percent / 100}D * pool * population / people AS population_part",
        "double(vat) - equal_part - population_part AS derivation_part",
        f"try_divide(derivation_part, {derivation_percent / 100}D * pool) AS derivation_share",
    )
