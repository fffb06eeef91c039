"""Impute missing cells as a state factor (its share) times a month factor (the revenue pool).

The factors are fitted so that their products reproduce the observed total of every state and month.
Given the month factors, a state's factor follows from its own cells, so only the month factors are
iterated, using the method of Maystre and Grossglauser, "Fast and Accurate Inference of
Plackett-Luce Models" (2015). It converges in a few passes where iterative proportional fitting can
take thousands. Each pass aggregates all states into one month-by-month matrix, whose size depends
only on the number of months.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.cells import sum_gross_per_cell
from tallyloom.workers import register_pickle_by_value
from tallyloom.workspace import materialize

register_pickle_by_value(__name__)

_ESTIMATE_SCHEMA = (
    "state string, disbursement_date date, estimate double, observed_months bigint"
)


def impute_missing_cells(
    income_df: DataFrame, tolerance: float = 1e-7, max_passes: int = 200
) -> DataFrame:
    """Impute cells with no positive gross whose state and month are connected by observed cells."""
    series_df = materialize(
        sum_gross_per_cell(income_df)
        .filter("gross > 0")
        .selectExpr(
            "state",
            "struct(unix_date(disbursement_date) day, double(gross) gross) cell",
        )
        .groupBy("state")
        .agg(expr("collect_list(cell) AS cells")),
        "series",
    )
    monthly_means = (
        series_df.selectExpr("inline(cells)").groupBy("day").avg("gross").collect()
    )
    days, factors = np.array(sorted(monthly_means)).reshape(-1, 2).T
    for _ in range(max_passes):
        correction, groups = _solve_balance_equations(
            _compute_flow_matrix(series_df, days, factors)
        )
        factors = factors * correction
        if np.abs(np.log(correction)).max(initial=0) < tolerance:
            return series_df.mapInArrow(
                partial(_estimate_missing_cells, days, factors, groups),
                _ESTIMATE_SCHEMA,
            )
    raise RuntimeError(f"the month factors did not settle within {max_passes} passes")


def _compute_flow_matrix(
    series_df: DataFrame, days: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute flows (i, j): the amount observed in month j that the factors assign to month i."""
    flow_table = (
        series_df.select("cells")
        .mapInArrow(
            partial(_compute_partial_flows, days, factors), "at bigint, flow double"
        )
        .groupBy("at")
        .agg(expr("sum(flow) AS flow"))
        .toArrow()
    )
    flows = np.zeros((len(days), len(days)))
    flows.flat[flow_table["at"].to_numpy()] = flow_table["flow"].to_numpy()
    return flows


def _solve_balance_equations(flows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return multipliers that balance each month's inflow and outflow, and each month's group.

    Uses subtraction-free GTH elimination (Grassmann, Taksar and Heyman, 1985), which is numerically
    stable when amounts differ by many orders of magnitude. Groups are connected components: a month
    with no remaining flow to an earlier month starts a new one.
    """
    num_months = len(flows)
    flows = flows.copy()
    outflow = np.zeros(num_months)
    for month in reversed(range(num_months)):
        outflow[month] = flows[month, :month].sum()
        if outflow[month]:
            transition_probs = flows[month, :month] / outflow[month]
            flows[:month, :month] += np.outer(flows[:month, month], transition_probs)
    multipliers = np.ones(num_months)
    groups = np.arange(num_months)
    for month in np.flatnonzero(outflow):
        multipliers[month] = multipliers[:month] @ flows[:month, month] / outflow[month]
        groups[month] = groups[flows[month, :month].argmax()]
    return multipliers, groups


def _to_state_month_matrix(batch: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Convert a batch of states to a dense state-by-month matrix, with 0 for unobserved cells."""
    cells = batch["cells"].flatten()
    matrix = np.zeros((batch.num_rows, len(days)))
    row_indices = batch["cells"].value_parent_indices()
    matrix[row_indices, np.searchsorted(days, cells.field("day"))] = cells.field(
        "gross"
    )
    return matrix


def _compute_partial_flows(
    days: np.ndarray, factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    flows = np.zeros((len(days), len(days)))
    for batch in batches:
        matrix = _to_state_month_matrix(batch, days)
        weights = (matrix > 0) * factors
        flows += (weights / weights.sum(axis=1, keepdims=True)).T @ matrix
    flat_indices = np.flatnonzero(flows)
    yield pa.record_batch({"at": flat_indices, "flow": flows.flat[flat_indices]})


def _estimate_missing_cells(
    days: np.ndarray,
    factors: np.ndarray,
    groups: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = _to_state_month_matrix(batch, days)
        observed = matrix > 0
        state_factors = matrix.sum(axis=1) / (observed @ factors)
        connected = groups[observed.argmax(axis=1)][:, None] == groups
        row_indices, month_indices = np.nonzero(connected & ~observed)
        yield pa.record_batch(
            {
                "state": batch["state"].take(row_indices),
                "disbursement_date": days[month_indices]
                .astype(int)
                .astype("datetime64[D]"),
                "estimate": state_factors[row_indices] * factors[month_indices],
                "observed_months": observed.sum(axis=1)[row_indices],
            }
        )
