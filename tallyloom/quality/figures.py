"""Reconciliation, outlier detection and audit checks for amounts in the published table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    concat,
    expr,
    sort_array,
    trunc,
    upper,
)

from tallyloom.functions.dates import month_index
from tallyloom.functions.numbers import exact_sum, exact_row_sum, doubled_median
from tallyloom.functions.text import normalize_key
from tallyloom.operators.cells import sum_gross_per_cell
from tallyloom.operators.skew import skew_join
from tallyloom.schemas import AMOUNT_COLUMNS, CELL_KEY, COMPONENT_COLUMNS, GROSS_COLUMN
from tallyloom.workspace import materialize

# Truncating six components to integers can leave their sum up to this much below the total.
TOTAL_TOLERANCE = 5
FLAG_COLUMNS = ("bad_total", "unlisted", "bad_lg_count", "bad_derivation")


def reconcile_totals(income: DataFrame, tolerance: int = TOTAL_TOLERANCE) -> DataFrame:
    """Return rows whose gross differs from the sum of its components by more than ``tolerance``."""
    return (
        income.selectExpr(
            *CELL_KEY,
            "source_file",
            GROSS_COLUMN,
            f"{exact_row_sum(*COMPONENT_COLUMNS)} component_sum",
        )
        .withColumn("difference", expr(f"{GROSS_COLUMN} - component_sum"))
        .filter(f"abs(difference) > {tolerance:d}")
    )


def flag_rows(income: DataFrame, members: DataFrame) -> DataFrame:
    """Add the four ``FLAG_COLUMNS`` and the reference ``listed_lg_count`` to every row."""
    state_lookup = members.selectExpr(
        "state", "lg_count AS listed_lg_count", "oil_status", "true AS listed"
    )
    return skew_join(income, state_lookup, ["state"], "left").selectExpr(
        *income.columns,
        "listed_lg_count",
        f"abs({GROSS_COLUMN} - {exact_row_sum(*COMPONENT_COLUMNS)}) > {TOTAL_TOLERANCE} AS bad_total",
        "listed IS NULL AS unlisted",
        "coalesce(lg_count != listed_lg_count, false) AS bad_lg_count",
        "oil_derivation != 0 AND oil_status <=> 'No' AS bad_derivation",
    )


def dimension_violations(income: DataFrame, members: DataFrame) -> DataFrame:
    """Validate income rows against the state dimension, returning one row per rule violation."""
    rules_expr = """
        stack(3, 'unlisted_state', unlisted, NULL, NULL,
                 'lg_count', bad_lg_count, bigint(lg_count), bigint(listed_lg_count),
                 'oil_derivation', bad_derivation, oil_derivation, 0L
        ) AS (rule, broken, found, expected)"""
    return (
        flag_rows(income, members)
        .filter("unlisted OR bad_lg_count OR bad_derivation")
        .selectExpr(*CELL_KEY, "source_file", rules_expr)
        .filter("broken")
        .drop("broken")
    )


def flag_unusual_payments(
    income: DataFrame, window_months: int = 6, factor: int = 3, min_neighbours: int = 3
) -> DataFrame:
    """Return state-months whose gross is over ``factor`` times above or below the rolling median.

    The median is exact and covers the state's other months within ``window_months`` calendar months
    on either side.
    """
    state_window = Window.partitionBy("state").orderBy(month_index("disbursement_date"))
    preceding = collect_list("gross").over(
        state_window.rangeBetween(-window_months, -1)
    )
    following = collect_list("gross").over(state_window.rangeBetween(1, window_months))
    # Twice the median is an integer, which keeps both comparisons exact.
    doubled_median_expr = doubled_median("nearby")
    direction_expr = f"""
        CASE WHEN 2 * gross > {factor} * doubled THEN 'high'
             WHEN 2 * gross * {factor} < doubled THEN 'low' END AS direction"""
    return (
        sum_gross_per_cell(income)
        .withColumn("nearby", sort_array(concat(preceding, following)))
        # The generator blocks predicate pushdown, so each array is sorted only once.
        .selectExpr(
            "*",
            f"stack(1, size(nearby), {doubled_median_expr}) AS (neighbours, doubled)",
        )
        .selectExpr(
            *CELL_KEY,
            "gross",
            "neighbours",
            "double(doubled) / 2 AS typical",
            direction_expr,
        )
        .filter(
            f"neighbours >= {min_neighbours} AND typical > 0 AND direction IS NOT NULL"
        )
    )


def check_discrepancy_tickets(tickets: DataFrame, income: DataFrame) -> DataFrame:
    """Assign a verdict to each discrepancy ticket by comparing it with the published table.

    Published rows are first aggregated to distinct amounts, so each ticket matches at most one row
    per join. This avoids fan-out when many tickets and rows share a key.
    """
    row_key = ["source_file", "label", "disbursement_date"]
    is_complete_expr = f"""
        measure IN {AMOUNT_COLUMNS} AND source_file IS NOT NULL AND beneficiary IS NOT NULL
        AND report_month IS NOT NULL AND expected_amount IS NOT NULL AND seen_amount IS NOT NULL"""
    normalized_tickets = tickets.withColumns(
        {
            "label": normalize_key("beneficiary"),
            "disbursement_date": trunc("report_month", "month"),
            "complete": expr(is_complete_expr),
        }
    )
    disputed_keys = normalized_tickets.filter("complete").select(*row_key).distinct()
    published_amounts = materialize(
        skew_join(
            income.withColumn("label", upper("state")),
            disputed_keys,
            row_key,
            "left_semi",
        )
        .unpivot(row_key, list(AMOUNT_COLUMNS), "measure", "amount")
        .groupBy(*row_key, "measure", "amount")
        .count(),
        "disputed-figures",
    )
    join_key = [*row_key, "measure"]
    row_counts = published_amounts.groupBy(*join_key).agg(
        expr("sum(count) AS matching_rows")
    )
    resolved_lookup = published_amounts.selectExpr(
        *join_key, "amount AS expected_amount", "true AS resolved"
    )
    confirmed_lookup = published_amounts.selectExpr(
        *join_key, "amount AS seen_amount", "true AS confirmed"
    )
    return (
        skew_join(normalized_tickets, row_counts, join_key, "left")
        .join(resolved_lookup, [*join_key, "expected_amount"], "left")
        .join(confirmed_lookup, [*join_key, "seen_amount"], "left")
        .selectExpr(
            "ticket_id",
            "if(complete, coalesce(matching_rows, 0), 0) AS matching_rows",
            """CASE WHEN complete IS NOT TRUE THEN 'incomplete'
                    WHEN matching_rows IS NULL THEN 'not_found'
                    WHEN resolved THEN 'resolved'
                    WHEN confirmed THEN 'confirmed'
                    ELSE 'differs' END AS verdict""",
        )
    )


def audit_sample(
    income: DataFrame, samples_per_month: int = 20, seed: int = 0
) -> DataFrame:
    """Sample (state, file) items, stratified by month, for manual review against the reports.

    Items with the lowest seeded hash are selected, so the sample is uniform within each month and
    independent of row order. Spark applies the top-N limit per task before shuffling by month.
    """
    item_key = ["disbursement_date", "state", "source_file"]
    items = income.groupBy(*item_key).agg(exact_sum(GROSS_COLUMN, "gross"))
    sample_rank_expr = f"""
        row_number() OVER (PARTITION BY disbursement_date
                           ORDER BY xxhash64({seed:d}, {", ".join(item_key)}), state, source_file)"""
    monthly_counts = items.groupBy("disbursement_date").agg(
        expr("count(gross) AS month_items")
    )
    return (
        items.withColumn("draw", expr(sample_rank_expr))
        .filter(f"draw <= {samples_per_month:d}")
        .join(broadcast(monthly_counts), "disbursement_date")
        .select(*item_key, "gross", "month_items")
    )
