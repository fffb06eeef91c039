"""Mine (anchor, positive, hard negative) triplets for contrastive training.

Two exact searches are run, first for positives and then for negatives. Each hash-partitions the
candidates into *shards* and the anchors into *blocks* of bounded size, regardless of label skew or
duplicates. A block's anchors are clustered once, and each cluster then scans one list per shard;
see ``shared_lists``. For positives, a block is paired only with the shards of its own labels.

A few *pilot* shards are searched first. An anchor's k-th score there becomes the threshold for the
remaining shards, so their scans terminate earlier and their output grows only with the square root
of the shard count.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, xxhash64

from tallyloom.llm.documents import deduplicate_by_id
from tallyloom.llm.shared_lists import SCORE_LIMIT, ShardSearch, cluster_anchors
from tallyloom.operators.skew import join_group_totals
from tallyloom.session import get_parallelism
from tallyloom.workspace import materialize

# Row weight is the vector length plus a fixed overhead, which caps rows per task for short vectors.
_WEIGHT = "bigint(size(vector)) + 16"
_ANCHOR_WEIGHT = f"if(is_anchor, {_WEIGHT}, 0)"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score,
    inclusive. Lower scores provide little training signal, and higher ones are probably mislabeled
    positives. Components are quantized by multiplying by ``scale`` and rounding down, which makes
    all scores exact.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 200:
            raise ValueError(
                "the percentages must be in order, and lie between 0 and 200"
            )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    task_values: int = 1 << 22,
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``rows`` must have ``vec_id``, ``embedding`` and ``label`` columns. A score is the inner product
    with the anchor, and candidates are ranked by descending score, then ascending id. Positives are
    the top other rows with the anchor's label; negatives are the top rows with a different label
    whose score is in range. ``rank`` numbers each positive's negatives from 1. A positive with no
    negatives, or with a score below 0, produces no rows.

    Rows are dropped if their id, label or embedding is null, or if any component is null or not
    finite. The rest are deduplicated by id. Embeddings are never truncated, and the shorter of two
    is treated as zero-padded. Scores that exceed 62 bits raise an error. Other columns are read
    only by ``is_anchor``. Empty input returns no rows. Each task holds about ``task_values``
    candidate components and as many anchor components; this setting does not affect the result.
    """
    vectors = materialize(
        _quantize_embeddings(rows, is_anchor, config.scale), "vectors"
    )
    vectors = deduplicate_by_id(vectors, "vec_id")
    totals = vectors.selectExpr(f"sum({_WEIGHT})", f"sum({_ANCHOR_WEIGHT})").first()
    total_weight, anchor_weight = (total or 0 for total in totals)
    # Use smaller shards for small tables to keep all cores busy.
    weight_per_core = total_weight // get_parallelism(rows.sparkSession)
    values_per_shard = min(task_values, max(weight_per_core, task_values // 64, 1))
    num_shards = total_weight // values_per_shard + 1

    label_pools = join_group_totals(
        vectors.withColumn("pool", pmod(xxhash64("label"), num_shards)),
        ["pool"],
        "vec_id",
        expr(f"ceil(sum({_WEIGHT}) / {values_per_shard}) AS shards"),
        expr(f"ceil(sum({_ANCHOR_WEIGHT}) / {task_values}) AS blocks"),
        having="blocks > 0",
    )
    full_range_band = (
        f"array(struct(0 AS tag, {-SCORE_LIMIT}L AS low, {SCORE_LIMIT}L AS high))"
    )
    anchors = label_pools.filter("is_anchor").withColumn("bands", expr(full_range_band))
    positives = _search_top_k(label_pools, anchors, config.positives, same_label=True)

    grid = {"pool": 0, "shards": num_shards, "blocks": anchor_weight // task_values + 1}
    global_pool = vectors.withColumns(
        {name: lit(n).cast("long") for name, n in grid.items()}
    )
    anchors = global_pool.filter("is_anchor").join(
        _compute_negative_bands(positives, config), "vec_id"
    )
    return _search_top_k(
        global_pool, anchors, config.negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "tag.vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "tag.score AS positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(rows: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    is_finite = expr("forall(embedding, x -> abs(double(x)) < double('infinity'))")
    return rows.filter(is_finite & isnotnull("label")).select(
        col("vec_id").cast("long"),
        "label",
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector"),
    )


def _compute_negative_bands(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute each anchor's ``bands``: the integer score range for each positive's negatives."""
    decimal_score = "CAST(score AS DECIMAL(20))"
    low = f"bigint(ceil({config.min_percent} * {decimal_score} / 100)) AS low"
    high = f"bigint(floor({config.max_percent} * {decimal_score} / 100)) AS high"
    bands = expr(
        f"collect_list(struct(struct(vec_id, score) AS tag, {low}, {high})) AS bands"
    )
    return materialize(positives.groupBy("anchor_id").agg(bands), "bands").toDF(
        "vec_id", "bands"
    )


def _search_top_k(
    candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` hits per band, pairing every block with every shard in its ``pool``."""
    blocks = _assign_hash_partition(anchors, "block")
    clustered_schema = blocks.selectExpr("*", "0 AS cluster").schema
    clustered = blocks.groupBy("pool", "block").applyInArrow(
        cluster_anchors, clustered_schema
    )
    clustered = materialize(clustered, "anchors")

    shards = _assign_hash_partition(candidates, "shard")
    is_pilot = expr("shard < floor(sqrt(shards))")
    pilot_hits = materialize(
        _keep_top_k(_hits(shards, clustered, is_pilot, k, same_label), k), "hits"
    )
    remaining_hits = _hits(
        shards,
        _raise_score_thresholds(clustered, pilot_hits, k),
        ~is_pilot,
        k,
        same_label,
    )
    return _keep_top_k(pilot_hits.drop("rank").unionByName(remaining_hits), k)


def _hits(
    shards: DataFrame, anchors: DataFrame, is_searched: Column, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` hits per band from each shard selected by ``is_searched``."""

    def replicate_and_group(rows: DataFrame, partition_col: str) -> GroupedData:
        replicated = rows.withColumn(
            partition_col, expr(f"explode(sequence(0L, {partition_col}s - 1))")
        )
        return replicated.filter(is_searched).groupBy("pool", "block", "shard")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return ShardSearch(shard, block, k, same_label).results()

    output_template = anchors.selectExpr(
        "0L AS anchor_id", "bands[0].tag AS tag", "vec_id", "0L AS score"
    )
    cogrouped = replicate_and_group(shards, "block").cogroup(
        replicate_and_group(anchors, "shard")
    )
    return cogrouped.applyInArrow(search, output_template.schema)


def _raise_score_thresholds(
    anchors: DataFrame, pilot_hits: DataFrame, k: int
) -> DataFrame:
    """Raise each band's lower bound to its k-th pilot score, if any. Ties can still win on id."""
    kth_hits = pilot_hits.filter(col("rank") == k).groupBy(
        col("anchor_id").alias("vec_id")
    )
    thresholds = kth_hits.agg(
        expr("map_from_entries(collect_list(struct(tag, score))) AS bars")
    )
    updated_band = (
        "struct(b.tag, coalesce(try_element_at(bars, b.tag), b.low) AS low, b.high)"
    )
    return (
        anchors.join(thresholds, "vec_id", "left")
        .withColumn("bands", expr(f"transform(bands, b -> {updated_band})"))
        .drop("bars")
    )


def _assign_hash_partition(rows: DataFrame, partition_col: str) -> DataFrame:
    return rows.withColumn(
        partition_col,
        expr(f"pmod(xxhash64(vec_id, '{partition_col}'), {partition_col}s)"),
    )


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY anchor_id, tag ORDER BY score DESC, vec_id)"
    return hits.withColumn("rank", expr(rank)).filter(col("rank") <= k)
