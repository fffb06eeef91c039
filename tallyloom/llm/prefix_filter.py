"""Split oversized candidate groups by prefix filtering, without losing any similar pair.

Sort a group's shingles by ascending frequency. Similar documents overlap so much that their first
common shingle lies in a short *prefix* of both (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008). The documents with a given shingle in their prefix therefore
form a smaller group, in which all earlier shingles can be dropped. This repeats while it reduces
the cost, each time with frequencies recomputed within the smaller group, where more and more
shingles are unshared.

Not every pair in a group needs comparing. Members of the same component are already connected. And
the shorter document of a similar pair is *tight*: it has enough shingles left to be similar to a
document of its own size. So either the largest component or all non-tight members are marked
*passive*, and are compared only with the remaining *active* members.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize, drop_scratch_tables

# Shingle count plus a fixed overhead, to bound a block's document count even for short documents.
DOC_WEIGHT_SQL = "n_shingles + 2000"

# Split a group if its active members fill over two blocks and splitting saves at least 25% in cost.
_IS_OVERSIZED_SQL = "active_blocks > 2"
_SHOULD_SPLIT_SQL = "4 * coalesce(split_cost, 0) <= 3 * cost"


def refine_candidate_groups(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_weight: int
) -> DataFrame:
    """Split groups so that every similar pair from different components still shares a group.

    ``members`` has ``group``, ``doc_id``, ``component`` and ``n_shingles``, and ``shingle_sets``
    has each document's ``shingles``. The result has ``group``, ``doc_id``, an ``active`` flag, and
    the number of ``active_blocks`` and ``passive_blocks`` in the group. If almost all members are
    close to the similarity threshold, no exact filter helps, and the group is not split.
    """
    members = members.selectExpr("*", "0L AS parent", "0 AS skipped", "true AS tight")
    shingle_sets = shingle_sets.selectExpr("0L AS parent", "doc_id", "shingles")
    plans = materialize(_plan_comparisons(members, block_weight), "plans")
    final_groups, scratch_tables = [], [plans]
    while not (oversized := plans.filter(_IS_OVERSIZED_SQL)).isEmpty():
        oversized_members = skew_join(members, oversized.select("group"), ["group"])
        previous_sets = shingle_sets
        shingle_sets = materialize(
            _sort_shingles_by_frequency(oversized_members, shingle_sets, min_percent),
            "sets",
        )
        drop_scratch_tables(previous_sets)
        children = materialize(
            _build_prefix_groups(shingle_sets, min_percent), "groups"
        )
        child_plans = materialize(_plan_comparisons(children, block_weight), "plans")
        split_costs = (
            child_plans.groupBy("parent").agg(F.sum("cost")).toDF("group", "split_cost")
        )
        to_split = materialize(
            oversized.join(split_costs, "group", "left").filter(_SHOULD_SPLIT_SQL),
            "splits",
        )

        final_groups.append(
            _assign_roles(members, plans.join(to_split, "group", "left_anti"))
        )
        scratch_tables += [children, child_plans, to_split]
        members = children
        plans = skew_join(
            child_plans, to_split.selectExpr("group AS parent"), ["parent"]
        )
    groups = materialize(
        reduce(DataFrame.union, final_groups, _assign_roles(members, plans)), "groups"
    )
    drop_scratch_tables(shingle_sets, *scratch_tables)
    return groups


def _plan_comparisons(members: DataFrame, block_weight: int) -> DataFrame:
    """Compute block counts and ``cost`` (the weight to shuffle) per group with pairs to compare."""
    return (
        members.groupBy("parent", "group", "component")
        .agg(
            expr(f"sum({DOC_WEIGHT_SQL}) AS weight"),
            expr(f"sum(if(tight, {DOC_WEIGHT_SQL}, 0)) AS tight"),
        )
        .groupBy("parent", "group")
        .agg(
            expr("sum(weight) AS total"),
            expr("sum(tight) AS tight"),
            expr("max(struct(weight, component)) AS largest"),
        )
        .withColumn("active", expr("least(tight, total - largest.weight)"))
        .withColumn("passive", expr(f"if(total > {block_weight}, total - active, 0)"))
        .filter("active > 0")
        .selectExpr(
            "parent",
            "group",
            "if(active < tight, largest.component, NULL) AS passive_component",
            f"ceil(active / {block_weight}) AS active_blocks",
            f"ceil(passive / {block_weight}) AS passive_blocks",
            "double(total) * active_blocks + double(active) * passive_blocks AS cost",
        )
    )


def _assign_roles(members: DataFrame, plans: DataFrame) -> DataFrame:
    return skew_join(members, plans.drop("parent"), ["group"]).selectExpr(
        "group",
        "doc_id",
        "passive_blocks = 0 OR coalesce(component != passive_component, tight) AS active",
        "active_blocks",
        "passive_blocks",
    )


def _sort_shingles_by_frequency(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the shingles each member shares with other components, rarest first.

    Members that share too few to reach ``min_percent`` are dropped.
    """
    doc_shingles = shingle_sets.select("parent", "doc_id", "shingles")
    shingles = skew_join(members, doc_shingles, ["parent", "doc_id"]).selectExpr(
        "group AS parent",
        "doc_id",
        "component",
        "n_shingles",
        "explode(slice(shingles, skipped + 1, size(shingles))) AS shingle",
    )
    shared_shingles = (
        shingles.groupBy("parent", "shingle")
        .agg(
            expr("count(*) AS holders"),
            expr("min(component) < max(component) AS several"),
        )
        .filter("several")
    )
    return (
        skew_join(shingles, shared_shingles, ["parent", "shingle"])
        .groupBy("parent", "doc_id", "component", "n_shingles")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, shingle))).shingle AS shingles"
            )
        )
        .filter(f"100L * size(shingles) >= {min_percent} * n_shingles")
    )


def _build_prefix_groups(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Group documents by prefix shingle, recording how many shingles each has ``skipped``.

    If a posting list's shingle is the first that a pair has in common, then only the shingles
    ``left`` from there on can be in the pair's intersection, while those either document has missed
    are in its union. Shingles from the same passage have nearly identical posting lists, so each
    list is keyed by a hash of two pseudorandom tight members, which merges such lists.
    """
    prefix_sql = f"slice(shingles, 1, int(size(shingles) - ({min_percent} * n_shingles - 1) DIV 100))"
    postings = (
        shingle_sets.selectExpr("*", f"posexplode({prefix_sql}) AS (skipped, shingle)")
        .selectExpr("* EXCEPT (shingles)", "bigint(size(shingles) - skipped) AS left")
        .withColumn(
            "tight",
            expr(f"{100 + min_percent} * left >= {2 * min_percent} * n_shingles"),
        )
    )
    member_hash_sql = "if(tight, xxhash64(parent, doc_id), NULL)"
    shingle_stats = postings.groupBy("parent", "shingle").agg(
        expr(f"xxhash64(min({member_hash_sql}), max({member_hash_sql})) AS group"),
        expr("any(tight) AND min(component) < max(component) AS hopeful"),
        expr("min(n_shingles - left) AS fewest_missed"),
        expr("min(n_shingles) AS shortest"),
    )
    return (
        skew_join(postings, shingle_stats.filter("hopeful"), ["parent", "shingle"])
        .filter(f"100 * left >= {min_percent} * (n_shingles + fewest_missed)")
        .filter(
            f"{100 + min_percent} * left >= {min_percent} * (n_shingles + shortest)"
        )
        .groupBy("parent", "group", "doc_id", "component", "n_shingles")
        .agg(expr("min(skipped) AS skipped"), expr("any(tight) AS tight"))
    )
