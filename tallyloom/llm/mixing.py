"""Sample a training mix whose token counts follow target weights over a hierarchy of groups.

Each node's token budget is split among its children by weight. If a child cannot fill its share,
the remainder is redistributed to its siblings, and moves up to the parent's siblings only once they
are all exhausted. A low-resource source therefore does not reduce its language's budget, nor a
low-resource language its domain's. Siblings, like the documents in a leaf, are processed with
range-partitioned prefix sums, so there is no limit on their number.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    create_map,
    expr,
    least,
    length,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyloom.llm.batches import broadcast_model, sanitized_text
from tallyloom.llm.encoding import Encoder
from tallyloom.llm.prefix_sums import add_prefix_sums
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize

UNKNOWN = "unknown"

_WEIGHT_DIGITS = 9


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a grouping column and the relative weight of each value."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= w < float("inf") for w in (*self.weights.values(), self.other_weight)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def name(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit(UNKNOWN))

    def weight(self, group_name: Column) -> Column:
        """Return the group's weight as an integer so that sums are exact.

        Weights are scaled to keep nine significant digits of the largest weight.
        """
        max_weight = max([*self.weights.values(), self.other_weight]) or 1
        scale = 10 ** (_WEIGHT_DIGITS - math.ceil(math.log10(max_weight)))

        def quantize(weight: float) -> int:
            return max(round(weight * scale), 1) if weight else 0

        weights = {value: quantize(weight) for value, weight in self.weights.items()}
        return lookup_value(group_name, weights, quantize(self.other_weight)).cast(
            "long"
        )


@dataclass(frozen=True)
class Recipe:
    """Mix settings. The total budget is ``tokens`` if set, else ``corpus_share`` of all tokens."""

    levels: Sequence[MixLevel]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def lookup_value(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up ``key`` in a small literal mapping, falling back to ``default``."""
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(map_col[key], lit(default)) if mapping else lit(default)


def mix_sources(
    docs: DataFrame, recipe: Recipe, token_count_col: Column | str = "n_tokens"
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per sampled document and epoch.

    The output columns are ``doc_id``, ``leaf``, ``epoch``, ``n_tokens``, ``n_taken`` and
    ``position``. ``token_count_col`` is each document's token count, e.g. from ``count_tokens``,
    and ``leaf`` lists its group at each level.

    Within a leaf, each epoch is shuffled using the seed, with ties broken by ID, and ``position``
    is the zero-based index in that order. Documents are taken in order, epoch by epoch, until the
    leaf's budget is reached. ``n_taken`` is less than ``n_tokens`` only for the document that
    crosses the budget. If the whole hierarchy has too few tokens, all of it is used ``max_epochs``
    times.

    Null groups are named ``unknown``. Documents can be any length, but those with a null or
    non-positive token count are never sampled. Rows with a null ID are dropped, and duplicate IDs
    are resolved by keeping the row with the most tokens. Other columns are not read. Empty input
    returns no rows.
    """
    leaf = array(*(level.name() for level in recipe.levels))
    doc_sizes = (
        docs.select("doc_id", leaf, token_count_col)
        .toDF("doc_id", "leaf", "n_tokens")
        .groupBy("doc_id")
        .agg(expr("max(struct(bigint(n_tokens) AS n_tokens, leaf)) AS size"))
    )
    doc_sizes = materialize(doc_sizes.select("doc_id", "size.*"), "sizes")
    doc_sizes = doc_sizes.filter("doc_id IS NOT NULL AND n_tokens > 0")
    leaves = materialize(
        doc_sizes.groupBy("leaf").agg(expr("sum(n_tokens) AS supply")), "leaves"
    )
    return _sample_to_budget(
        doc_sizes, plan_budgets(leaves, recipe).filter("budget > 0"), recipe.seed
    )


def truncate_to_taken_tokens(samples: DataFrame, encoder: Encoder) -> DataFrame:
    """Truncate each ``text`` to the first ``n_taken`` of its ``n_tokens`` byte-level tokens.

    An incomplete trailing character is dropped. ``n_chars`` is updated if the column exists. Texts
    that are taken in full are unchanged.
    """
    encoder_bc = broadcast_model(samples.sparkSession, encoder)

    def truncate_text(text: str, count: int) -> str:
        # A byte-level vocabulary represents each byte as one character.
        n_bytes = sum(map(len, encoder_bc.value.tokens(text)[:count]))
        return text.encode()[:n_bytes].decode(errors="ignore")

    @arrow_udf("string")
    def truncate_udf(texts: pa.Array, counts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), counts.to_pylist())
        return pa.array(
            [text and truncate_text(text, count) for text, count in pairs], pa.string()
        )

    truncated = truncate_udf(
        when(expr("n_taken < n_tokens"), sanitized_text()), "n_taken"
    )
    updates = {"text": truncated, "n_chars": length(truncated)}
    return samples.withColumns(
        {c: coalesce(updates[c], c) for c in updates if c in samples.columns}
    )


def plan_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``budget`` for each ``leaf``, given its available tokens per epoch (``supply``)."""
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    weights = [
        level.weight(col("leaf")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    nodes = (
        leaves.withColumn("capacity", col("supply") * recipe.max_epochs)
        .filter(least("capacity", *weights) > 0)
        .select(
            "leaf", "capacity", posexplode(array(*weights)).alias("depth", "weight")
        )
        .groupBy(expr("slice(leaf, 1, depth + 1) AS node"), "depth", "weight")
        .agg(F.sum("capacity").alias("capacity"))
        .withColumn("parent", expr("slice(node, 1, depth)"))
    )
    saturation_order = [expr("capacity / weight"), "node"]
    nodes = add_prefix_sums(nodes, ["parent"], saturation_order, ["capacity", "weight"])
    nodes = materialize(nodes, "nodes")

    budgets = _allocate_sibling_budgets(
        nodes.filter("depth = 0").withColumn("available", lit(total_budget))
    )
    for depth in range(1, len(recipe.levels)):
        children = nodes.filter(f"depth = {depth}")
        parent_budgets = budgets.toDF("parent", "available")
        budgets = _allocate_sibling_budgets(
            skew_join(children, parent_budgets, ["parent"])
        )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        {"budget": 0}
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at capacity (water-filling).

    Siblings saturate in ascending order of capacity per weight. The first unsaturated sibling and
    all later ones share the budget left over by the saturated ones. Rounding the cumulative shares
    gives integer budgets that still sum to the parent's budget.
    """

    def decimal_product_sql(a: str, b: str) -> str:
        return f"CAST({a} AS DECIMAL(19)) * ({b})"

    def cumulative_share_sql(cumulative_weight: str) -> str:
        numerator = decimal_product_sql("rest", f"{cumulative_weight} - spent_weight")
        return f"({numerator} + rest_weight DIV 2) DIV rest_weight"

    remaining_budget = "available - capacity_before"
    remaining_weight = "weight_total - weight_before"
    remainders = (
        nodes.filter(
            f"{decimal_product_sql('capacity', remaining_weight)} > {decimal_product_sql('weight', remaining_budget)}"
        )
        .groupBy("parent")
        .agg(
            expr(f"max({remaining_budget}) AS rest"),
            expr(f"max({remaining_weight}) AS rest_weight"),
        )
    )
    share_sql = f"least(capacity, {cumulative_share_sql('weight_before + weight')} - {cumulative_share_sql('weight_before')})"
    budgets = (
        skew_join(nodes, remainders, ["parent"], "left")
        .withColumn("spent_weight", expr("weight_total - rest_weight"))
        .selectExpr(
            "node",
            f"if(weight_before >= spent_weight, {share_sql}, capacity) AS budget",
        )
    )
    return materialize(budgets, "budgets")


def _sample_to_budget(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    candidates = (
        skew_join(doc_sizes, budgets, ["leaf"])
        .withColumn("epoch", expr("explode(sequence(0, (budget - 1) DIV supply))"))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 11)
        )
        .withColumn("uses", lit(1))
    )
    return (
        add_prefix_sums(
            candidates, ["leaf", "epoch"], ["draw", "doc_id"], ["n_tokens", "uses"]
        )
        .withColumn(
            "n_taken",
            expr("least(n_tokens, budget - epoch * supply - n_tokens_before)"),
        )
        .filter("n_taken > 0")
        .withColumns({"epoch": expr("int(epoch)"), "position": col("uses_before")})
        .select("doc_id", "leaf", "epoch", "n_tokens", "n_taken", "position")
    )
