"""Skew-resistant joins that stay parallel when a hot key holds much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from tallyloom.session import get_parallelism


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that Spark can broadcast a small ``lookup`` or else split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. An aggregation on the same
    keys before or after the join silently disables this. Adding the keys' hash as an extra join key
    gives the join a partitioning that no other operator shares.
    """
    key_hash = F.hash(*keys)
    left, right = (side.withColumn("key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def join_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: Column,
    having: str = "true",
) -> DataFrame:
    """Add aggregates grouped by ``keys`` to each row, keeping the groups that satisfy ``having``.

    A window function would process each group in a single task. Instead, rows are salted by
    ``salt_by``, which should vary within a group, and each group's aggregates are replicated only
    for the salt values it contains. Large groups are thus joined across many tasks, while small
    groups add no overhead.
    """
    salt = expr(f"pmod(xxhash64({salt_by}), {4 * get_parallelism(rows.sparkSession)})")
    salted_df = rows.withColumn("salt", salt)
    totals_per_salt = (
        salted_df.groupBy(*keys)
        .agg(*agg_exprs, expr("collect_set(salt) AS salt"))
        .filter(having)
        .withColumn("salt", explode("salt"))
    )
    return salted_df.join(totals_per_salt, [*keys, "salt"]).drop("salt")
