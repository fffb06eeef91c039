"""Approximate aggregates using mergeable sketches, which shuffle fixed-size summaries, not rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tallyloom.operators.members import attach_zone
from tallyloom.schemas import COMPONENT_COLUMNS, GROSS_COLUMN

# With 2^14 entries, distinct counts have a 0.8% standard error and are exact below that cardinality.
_THETA_LG_NOM_ENTRIES = 14
# Keeps the quantile rank error within about 0.1%.
_KLL_K = 4096
_PERCENTILES = (10, 50, 90, 99)


def approx_state_coverage(income: DataFrame) -> DataFrame:
    """Estimate how many states receive each revenue type per month, per year and overall.

    A single scan builds one sketch per month and type, and these are merged for the coarser periods.
    A theta sketch retains the smallest hashes, so row order and duplicates do not affect estimates.
    """
    sketch_exprs = (f"""struct(count_if({name} > 0) AS paid_rows,
                   theta_sketch_agg(if({name} > 0, state_hash, NULL), {_THETA_LG_NOM_ENTRIES}) AS seen
            ) AS {name}""" for name in COMPONENT_COLUMNS)
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return (
        income.withColumn("state_hash", xxhash64("state"))
        .groupBy(expr("disbursement_date AS month"))
        .agg(*map(expr, sketch_exprs))
        .unpivot("month", list(COMPONENT_COLUMNS), "revenue_type", "paid")
        .filter("paid.paid_rows > 0")
        .selectExpr("revenue_type", f"explode({periods}) AS period", "paid.*")
        .groupBy("revenue_type", "period")
        .agg(
            expr("sum(paid_rows) AS paid_rows"),
            expr(
                f"theta_sketch_estimate(theta_union_agg(seen, {_THETA_LG_NOM_ENTRIES})) AS states"
            ),
        )
    )


def approx_allocation_quantiles(income: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate percentiles of monthly payments per zone and year, without interpolation."""
    return (
        attach_zone(income, members)
        .groupBy("year", "zone")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"kll_sketch_agg_bigint({GROSS_COLUMN}, {_KLL_K}) AS sketch"),
        )
        .selectExpr(
            "year",
            "zone",
            "row_count",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}"
                for p in _PERCENTILES
            ),
        )
    )
