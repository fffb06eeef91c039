"""Distributed prefix sums for groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyloom.session import get_parallelism
from tallyloom.workspace import materialize


def add_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum and the group total of each column in ``sum_cols``.

    The new columns are ``<column>_before`` and ``<column>_total``. ``order_cols`` must leave no
    ties. Rows are range-partitioned into roughly equal ranges and materialized. A row's prefix sum
    is its sum within its range plus the totals of earlier ranges, so even a heavily skewed group is
    spread across all tasks.
    """
    partitioned = df.repartitionByRange(
        get_parallelism(df.sparkSession), *group_cols, *order_cols
    )
    partitioned = materialize(
        partitioned.withColumn("range", spark_partition_id()), "ranges"
    )

    group_window = Window.partitionBy(*group_cols)
    range_totals = partitioned.groupBy(*group_cols, "range").agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    offsets = range_totals.select(
        *group_cols,
        "range",
        *(
            (F.sum(c).over(group_window.orderBy("range")) - col(c)).alias(f"{c}_before")
            for c in sum_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
    )
    range_window = Window.partitionBy(*group_cols, "range").orderBy(*order_cols)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        f"{c}_before": col(f"{c}_before") + F.sum(c).over(running_window) - col(c)
        for c in sum_cols
    }
    return (
        partitioned.join(offsets, [*group_cols, "range"])
        .withColumns(prefix_sums)
        .drop("range")
    )
