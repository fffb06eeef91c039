"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated to the lowest ID, the *original*.
2. Each original is indexed by its *keys*, the (coordinate, value) pairs of its signature. Similar
   documents share at least ``min_collisions`` keys, so they also share a key in their *prefixes*:
   all of their shared keys except the ``min_collisions - 1`` most frequent.
3. The lowest ID in a prefix posting list is its *pivot*. Documents are partitioned by their lowest
   pivot into *blocks* of bounded size. Each block counts collisions among its documents and their
   pivots, then verifies matches on the full shingle sets. This resolves almost all pairs.
4. Posting lists that still span multiple components are combined into candidate groups. An exact
   prefix and length filter on the shingles splits large groups, such as those formed by documents
   built from a few common passages.
5. The remaining candidates are compared block by block. Every pair in a posting list is therefore
   compared, pruned or already connected, without truncating lists or exploding them into pairs.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, explode, expr, lit, size

from tallyloom.llm.batches import add_text_columns
from tallyloom.llm.documents import select_document_texts, deduplicate_by_id
from tallyloom.llm.minhash import (
    SHINGLE_SET_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    link_block,
    shingle_sets,
    sketch,
)
from tallyloom.llm.prefix_filter import DOC_WEIGHT_SQL, refine_candidate_groups
from tallyloom.operators.bloom import bloom_prefilter
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize, drop_scratch_tables


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 300_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    ``component_id`` is the lowest ID in the component, and ``kept`` is true for that document. The
    similarity threshold is inclusive. Texts are split on ASCII whitespace and compared ignoring
    ASCII case. A text shorter than a shingle produces a single shingle, and null or blank texts
    never match. Long texts are compared in full.

    Rows with a null ID are dropped, rows with the same ID are treated as one document, and other
    columns are not read. ``block_weight`` controls how much data a task compares at once and does
    not affect the result. Empty input returns no rows.
    """
    texts = select_document_texts(docs)
    sketches = add_text_columns(texts, partial(sketch, similarity), SKETCH_SCHEMA)
    sketches = materialize(sketches.drop("text"), "sketches")
    doc_to_original = materialize(_map_exact_duplicates(sketches), "members")
    originals = doc_to_original.filter("doc_id = original").select("doc_id")
    candidates = materialize(
        _candidates(sketches.join(originals, "doc_id"), similarity), "keys"
    )
    drop_scratch_tables(sketches)

    postings = materialize(_build_prefix_postings(candidates, similarity), "postings")
    min_pivots = (
        postings.groupBy("doc_id")
        .agg(F.min("pivot").alias("home"))
        .join(doc_to_original, "doc_id")
    )
    block_docs = _split_groups(min_pivots, "home", block_weight).selectExpr(
        "doc_id",
        "n_shingles",
        "home",
        "xxhash64(home, part) AS block",
        "doc_id AS component",
    )
    texts = bloom_prefilter(texts, candidates, "doc_id", candidates.count())
    block_docs = block_docs.join(candidates, "doc_id").join(texts, "doc_id")
    block_docs = add_text_columns(
        block_docs, partial(shingle_sets, similarity), SHINGLE_SET_SCHEMA
    )
    block_docs = materialize(block_docs.drop("text"), "residents")
    roots = _find_connected_components(postings, block_docs, similarity, block_weight)
    drop_scratch_tables(candidates, postings, block_docs)

    return (
        skew_join(
            doc_to_original,
            roots.withColumnRenamed("node", "original"),
            ["original"],
            "left",
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(root, original) AS component_id")
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, preserving its columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids, "copies")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _map_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.drop("keys")
    min_ids = (
        digests.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first"))
    )
    return skew_join(digests, min_ids, ["set_digest"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS original"
    )


def _candidates(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return documents with at least ``min_collisions`` shared keys, and those keys rarest first."""
    postings = sketches.select("doc_id", explode("keys").alias("key"))
    key_counts = postings.groupBy("key").count().filter("count > 1")
    return (
        skew_join(postings, key_counts, ["key"])
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(count, key))).key AS keys"))
        .filter(size("keys") >= similarity.min_collisions)
    )


def _build_prefix_postings(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    prefix = F.slice("keys", 1, size("keys") - similarity.min_collisions + 1)
    postings = candidates.select("doc_id", explode(prefix).alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    return skew_join(postings, key_stats.filter("n > 1").drop("n"), ["key"])


def _split_groups(rows: DataFrame, group: str, max_weight: int) -> DataFrame:
    """Add a ``part`` column that hash-partitions each group into parts of about ``max_weight``."""
    total_weight = F.sum(expr(DOC_WEIGHT_SQL))
    part_counts = rows.groupBy(group).agg(
        ceil(total_weight / max_weight).alias("parts")
    )
    return skew_join(rows, part_counts, [group]).selectExpr(
        "*", "pmod(xxhash64(doc_id), parts) AS part"
    )


def _find_connected_components(
    postings: DataFrame,
    block_docs: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return the ``root`` of every ``node`` that is not the lowest ID in its component."""
    pivot_comparisons = _build_pivot_comparisons(postings, block_docs, block_weight)
    roots = connected_components(_find_similar_pairs(pivot_comparisons, similarity))

    labeled_docs = block_docs.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled_docs = labeled_docs.withColumn("component", coalesce("root", "doc_id"))
    unresolved = materialize(
        _select_cross_component_docs(postings, labeled_docs), "unsettled"
    )
    if unresolved.isEmpty():
        drop_scratch_tables(unresolved)
        return roots

    groups = refine_candidate_groups(
        unresolved, block_docs, similarity.min_percent, block_weight
    )
    extra_edges = _find_similar_pairs(
        skew_join(_open_visits(groups), labeled_docs, ["doc_id"]), similarity
    )
    final_roots = connected_components(roots.toDF("node", "other").union(extra_edges))
    drop_scratch_tables(unresolved, groups, roots)
    return final_roots


def _build_pivot_comparisons(
    postings: DataFrame, block_docs: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block with its documents' pivots, splitting large pivot sets into parts."""
    block_postings = postings.join(block_docs.select("doc_id", "block"), "doc_id")
    block_pivots = block_postings.selectExpr("pivot AS doc_id", "block").distinct()
    pivot_sizes = skew_join(
        block_pivots, block_docs.select("doc_id", "n_shingles"), ["doc_id"]
    )
    block_pivots = _split_groups(pivot_sizes, "block", block_weight).select(
        "doc_id", "block", "part"
    )
    indexed_docs = skew_join(
        block_docs, block_pivots.select("block", "part").distinct(), ["block"]
    )
    pivots = skew_join(
        block_pivots, block_docs.withColumnRenamed("block", "origin"), ["doc_id"]
    )
    external_pivots = pivots.filter("origin != block").drop("origin")
    return (
        indexed_docs.withColumn("resident", lit(True))
        .unionByName(external_pivots.withColumn("resident", lit(False)))
        .selectExpr("*", "xxhash64(block, part) AS meeting", "true AS probes")
    )


def _select_cross_component_docs(
    postings: DataFrame, labeled_docs: DataFrame
) -> DataFrame:
    """Select the non-pivot documents of posting lists that span multiple components.

    Each document's ``group`` is the minimum ``home`` (lowest pivot) in its posting list.
    """
    labels = labeled_docs.select("doc_id", "home", "component", "n_shingles")
    non_pivots = postings.filter("doc_id != pivot").join(labels, "doc_id")
    key_stats = non_pivots.groupBy("key").agg(
        expr("min(home) AS group"), expr("min(component) < max(component) AS mixed")
    )
    cross_component = skew_join(non_pivots, key_stats.filter("mixed"), ["key"])
    return cross_component.select(
        "group", "doc_id", "component", "n_shingles"
    ).distinct()


def _open_visits(groups: DataFrame) -> DataFrame:
    """Assign each document to the block pairs it is compared in, keyed by ``meeting``.

    Each active block is compared with itself and with every later block.
    """
    block_sql = """if(active, pmod(xxhash64(doc_id), active_blocks),
                  active_blocks + pmod(xxhash64(doc_id), passive_blocks))"""
    other_blocks_sql = "sequence(0, active_blocks + if(active, passive_blocks, 0) - 1)"
    return groups.selectExpr(
        "*", f"{block_sql} AS block", f"explode({other_blocks_sql}) AS other"
    ).selectExpr(
        "doc_id",
        "xxhash64(group, least(block, other), greatest(block, other)) AS meeting",
        "block >= other AS resident",
        "block <= other AS probes",
    )


def _find_similar_pairs(
    comparisons: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between similar probe and indexed rows in each comparison group (``meeting``)."""

    def find_edges(block: pa.Table) -> pa.Table:
        return link_block(similarity, block)

    return (
        comparisons.select(
            "meeting", "doc_id", "component", "keys", "shingles", "resident", "probes"
        )
        .groupBy("meeting")
        .applyInArrow(find_edges, "node long, other long")
    )
