"""Connected components of a graph stored as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize, drop_scratch_tables


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots are omitted.

    ``links_df`` has the columns ``node`` and ``other``. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    iteration count is logarithmic in the path length, and adjacency lists are never collected. Each
    iteration is materialized, so losing an executor recomputes only part of the current one.
    """
    edges_df = links_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges_df = materialize(edges_df.filter("node != root"), "edges")
    while not _has_converged(edges_df):
        previous_df = edges_df
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
        drop_scratch_tables(previous_df)
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(expr("min(root) AS lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = skew_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges_df, _find_min_neighbours(edges_df), ["node"])
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    node_status_df = endpoints_df.groupBy("id").agg(
        expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status_df.filter("unsettled").isEmpty()
