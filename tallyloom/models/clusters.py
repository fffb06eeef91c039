"""Deterministic k-means clustering of states by revenue mix.

MLlib's k-means uses a single initialization that depends on how the rows are partitioned. This
implementation runs many initializations in parallel, with one aggregation over all states per
iteration, and samples the initial centroids by hashing. The same input therefore always produces
the same clusters, and only centroids are collected to the driver.
"""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, lit, posexplode, struct

from tallyloom.functions.numbers import exact_sum
from tallyloom.schemas import COMPONENT_COLUMNS
from tallyloom.session import spread
from tallyloom.workspace import materialize

SHARE_COLUMNS = (
    "statutory_share",
    "derivation_share",
    "exchange_share",
    "ecology_share",
    "vat_share",
    "others_share",
)
# A run has converged once at most this fraction of the states would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002

Centroids = Sequence[Sequence[float]]


def compute_revenue_shares(income_df: DataFrame) -> DataFrame:
    """Compute each component's share of revenue for every state with a positive total."""
    return (
        income_df.groupBy("state")
        .agg(*(exact_sum(name, name) for name in COMPONENT_COLUMNS))
        .withColumn("total", expr(" + ".join(COMPONENT_COLUMNS)))
        .filter("total > 0")
        .selectExpr(
            "state",
            *(
                f"double({c}) / total AS {s}"
                for c, s in zip(COMPONENT_COLUMNS, SHARE_COLUMNS)
            ),
        )
    )


def revenue_mix_clusters(
    income_df: DataFrame, k: int = 4, starts: int = 20, max_passes: int = 300
) -> DataFrame:
    """Return each state's revenue shares with its ``cluster`` assignment.

    There are ``k`` clusters, or fewer if there are fewer distinct revenue mixes.

    Raises:
        RuntimeError: Not all runs have converged after ``max_passes`` iterations.
    """
    shares_df = materialize(spread(compute_revenue_shares(income_df), "state"), "mixes")
    initial_centroids = _init_centroids(shares_df, k, starts)
    if not initial_centroids[0]:
        return shares_df.withColumn("cluster", lit(0))
    active_runs = [(None, centroids) for centroids in initial_centroids]
    converged_runs = []
    for _ in range(max_passes):
        if active_runs:
            active_runs, newly_converged = _run_kmeans_iteration(shares_df, active_runs)
            converged_runs += newly_converged
    if active_runs or not converged_runs:
        raise RuntimeError(
            f"k-means did not settle on {k} groups within {max_passes} passes"
        )
    _, best_centroids = min(converged_runs, key=lambda run: run[0])
    return _add_centroid_distances(shares_df, best=[best_centroids]).selectExpr(
        *shares_df.columns, f"{_nearest_centroid_sql('best')} cluster"
    )


def _add_centroid_distances(
    shares_df: DataFrame, **centroids_by_column: Sequence[Centroids]
) -> DataFrame:
    """Explode to one row per state and run (``start``), with squared distances to its centroids.

    Passing the centroids as a single literal keeps the generated code identical across iterations.
    """
    centroids_json = lit(json.dumps(list(zip(*centroids_by_column.values()))))
    centroids_by_run = from_json(centroids_json, "array<array<array<array<double>>>>")
    distance_sql = " + ".join(
        f"pow({share} - centre[{i}], 2)" for i, share in enumerate(SHARE_COLUMNS)
    )
    return shares_df.select(
        "*", posexplode(centroids_by_run).alias("start", "own")
    ).selectExpr(
        *shares_df.columns,
        "start",
        *(
            f"transform(own[{i}], centre -> {distance_sql}) {name}"
            for i, name in enumerate(centroids_by_column)
        ),
    )


def _nearest_centroid_sql(distances_col: str) -> str:
    return f"int(array_position({distances_col}, array_min({distances_col})) - 1)"


def _init_centroids(shares_df: DataFrame, k: int, starts: int) -> list[Centroids]:
    """Initialize every run with k-means++, sampling states weighted by their squared distance."""
    centroids_by_run = [[] for _ in range(starts)]
    for centroid_index in range(k):
        uniform_sql = f"(shiftrightunsigned(xxhash64(state, start, {centroid_index}), 11) + 1) / pow(2, 53)"
        sampled_df = (
            _add_centroid_distances(shares_df, seeds=centroids_by_run)
            .withColumn("speed", expr("coalesce(array_min(seeds), 1)"))
            .filter("speed > 0")
            .groupBy("start")
            .agg(
                F.min(
                    struct(expr(f"-ln({uniform_sql}) / speed"), array(*SHARE_COLUMNS))
                )
            )
        )
        for run_index, (_, centroid) in sampled_df.collect():
            centroids_by_run[run_index].append(centroid)
    return centroids_by_run


def _run_kmeans_iteration(
    shares_df: DataFrame, active_runs: list[tuple[Centroids | None, Centroids]]
) -> tuple[list[tuple[Centroids, Centroids]], list[tuple[float, Centroids]]]:
    """Advance each run, given as its previous and current centroids, by one iteration.

    Returns the runs that are still active, and the cost and centroids of those that converged.
    An unconverged run with an empty cluster is discarded.
    """
    means_sql = ", ".join(
        f"{_deterministic_sum_sql(share)} / count(*)" for share in SHARE_COLUMNS
    )
    cluster_stats_df = (
        _add_centroid_distances(
            shares_df,
            old=[old or new for old, new in active_runs],
            new=[new for _, new in active_runs],
        )
        .selectExpr(
            "*",
            f"{_nearest_centroid_sql('old')} AS old_group",
            f"{_nearest_centroid_sql('new')} AS new_group",
        )
        .groupBy("start", "new_group")
        .agg(
            expr("count(*) AS states"),
            expr("count_if(new_group != old_group) AS moved"),
            expr(f"{_deterministic_sum_sql('new[old_group]')} AS cost"),
            expr(f"array({means_sql}) AS mean"),
        )
    )
    remaining_runs, converged_runs = [], []
    for run_index, cluster_rows in groupby(
        sorted(cluster_stats_df.collect()), lambda row: row.start
    ):
        _, _, cluster_sizes, reassigned_counts, costs, centroids = zip(*cluster_rows)
        old, new = active_runs[run_index]
        if old and sum(reassigned_counts) <= _CONVERGENCE_TOLERANCE * sum(
            cluster_sizes
        ):
            converged_runs.append((sum(costs), old))
        elif len(centroids) == len(new):
            remaining_runs.append((new, centroids))
    return remaining_runs, converged_runs


def _deterministic_sum_sql(value_sql: str) -> str:
    """Build SQL for a fixed-point sum, which adds only integers and so ignores row order."""
    scale = f"{2**24}D"
    high_part = f"rint({value_sql} * {scale})"
    return f"(sum({high_part}) + sum(rint(({value_sql} * {scale} - {high_part}) * {scale})) / {scale}) / {scale}"
