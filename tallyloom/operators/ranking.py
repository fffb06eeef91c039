"""Compute exact ranks over datasets too large to sort in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from tallyloom.session import get_parallelism

_MAX_BUCKETS = 4096


def add_ranks(
    df: DataFrame,
    rank_columns: Mapping[str, str],
    spread_by: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a descending rank for each ``{rank_col: value_col}`` entry. Ties share the lowest rank.

    Values are bucketed by approximate quantiles. A row's rank is its rank within its bucket plus
    the number of rows in higher buckets, so quantile accuracy affects only partition balance. A
    value equal to a boundary gets its own bucket. All rows in such a bucket tie, so it is salted by
    ``spread_by`` to avoid skew from very frequent values.

    Values must be non-null and finite. ``within`` should define a few large groups, such as months,
    because one count per group and bucket is broadcast. ``df`` is scanned several times, so pass a
    materialized DataFrame.
    """
    num_buckets = min(4 * get_parallelism(df.sparkSession), _MAX_BUCKETS)
    fractions = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    quantiles = df.selectExpr(
        *(
            f"percentile_approx({c}, array({fractions}), {4 * num_buckets})"
            for c in rank_columns.values()
        )
    ).first()
    higher_buckets_window = (
        Window.partitionBy(*within)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    salt = f"if(slice % 2 = 1, pmod(xxhash64({spread_by}), {num_buckets}), 0)"
    partition_keys = ", ".join([*within, "slice", salt])

    ranked_df = df
    for (rank_col, value_col), boundaries in zip(rank_columns.items(), quantiles):
        bucket_index = _bucket_index_expr(value_col, sorted(set(boundaries or [0])))
        bucket_offsets = (
            df.groupBy(*within, bucket_index.alias("slice"))
            .count()
            .select(
                *within,
                "slice",
                F.sum("count").over(higher_buckets_window).alias("rows_above"),
            )
        )
        ranked_df = (
            ranked_df.withColumn("slice", bucket_index)
            .withColumn(
                rank_col,
                expr(
                    f"rank() OVER (PARTITION BY {partition_keys} ORDER BY {value_col} DESC)"
                ),
            )
            .join(broadcast(bucket_offsets), [*within, "slice"], "left")
            .withColumn(rank_col, expr(f"{rank_col} + coalesce(rows_above, 0)"))
            .drop("slice", "rows_above")
        )
    return ranked_df


def compute_exact_medians(
    df: DataFrame, value_cols: Sequence[str], spread_by: str
) -> DataFrame:
    """Return one row with the row ``count`` and each column's median. Materialize ``df`` first."""
    row_count = df.count()

    def nth_largest_sql(value_col: str, n: int) -> str:
        return f"min(if({value_col}_rank <= {n}, {value_col}, NULL))"

    median_exprs = (
        f"({nth_largest_sql(c, (row_count + 1) // 2)} + {nth_largest_sql(c, row_count // 2 + 1)}) / 2 AS {c}"
        for c in value_cols
    )
    ranked_df = add_ranks(df, {f"{c}_rank": c for c in value_cols}, spread_by)
    return ranked_df.selectExpr("count(*) AS count", *median_exprs)


def _bucket_index_expr(value_col: str, boundaries: list[Decimal | float]) -> Column:
    """Binary-search the bucket index: 2 * (boundaries below the value), plus 1 if it equals one."""
    literals = ", ".join(
        f"{b}D" if isinstance(b, float) else f"{b}BD" for b in boundaries
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    return expr(f"""aggregate(
                array({steps}), 0,
                (at, step) -> if(get(array({literals}), at + step - 1) < {value_col}, at + step, at),
                at -> 2 * at + int(get(array({literals}), at) <=> {value_col}))""")
