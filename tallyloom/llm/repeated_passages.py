"""Exact substring deduplication of a corpus using sharded suffix arrays.

The corpus is too large to index on one machine, but it is enough to co-locate identical windows.

1. A window's *anchor* depends only on its bytes, so identical windows share an anchor. A window
   whose anchor occurs once in the corpus is unique, which rules out most text without shuffling it.
2. The remaining windows are assigned to a *shard* by the location of their anchor's first
   occurrence. Adjacent windows usually share a shard and are shuffled as a single text fragment.
3. Each task builds the Burrows-Wheeler transform of a few shards and extends intervals backwards
   up to the minimum length. Suffixes that still share an interval mark the start of a repeat.
4. A skewed shard, caused by a passage in very many documents, is split into parts. Each part also
   emits a 128-bit digest of each of its distinct windows, used to detect repeats across parts.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    log2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.llm import byte_windows
from tallyloom.llm.byte_windows import remove_spans, match_occurrences, sighted_spans
from tallyloom.llm.documents import select_document_texts
from tallyloom.operators.skew import skew_join
from tallyloom.session import get_parallelism
from tallyloom.workspace import materialize, drop_scratch_tables

_REMOVAL_SCHEMA = """
    kept binary, spans array<struct<start: int, end: int>>,
    short_spans array<struct<start: int, end: int, words: int>>
"""
# Anchors that first occur in the same document block of this size share a shard.
_LOCATION_BYTES = 4096
_WINDOWS_PER_BUCKET = 500_000


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_load: int = 1 << 16,
    short_bytes: int | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in
    the input, including self-overlaps. Every occurrence is removed, even the first. Matches never
    cross document boundaries. Spans are maximal and sorted, with an exclusive ``end``. ``kept`` is
    binary because a span boundary may fall inside a multi-byte character.

    Common prefixes are found in order of increasing length, so the same transforms can also detect
    shorter repeats. Set ``short_bytes`` to their length to return them as ``short_spans``, each
    with a ``words`` count. These spans are reported but not removed.

    Null and short texts have nothing removed, and long texts are never truncated. Rows with a null
    id are dropped, rows with the same id are treated as one document, and other columns are
    ignored. Anchors covering more than ``anchor_load`` bytes of text are split, which does not
    affect the result. Empty input produces no rows.
    """
    if not 1 <= (short_bytes or min_bytes) <= min_bytes <= 1 << 20:
        raise ValueError(
            "short_bytes and min_bytes must lie in order between 1 and 1,048,576"
        )
    widths = sorted({short_bytes or min_bytes, min_bytes})
    texts = select_document_texts(docs).withColumn(
        "text", expr("binary(coalesce(text, ''))")
    )
    find_anchor_runs = partial(byte_windows.anchor_runs, widths[0])
    runs = materialize(
        texts.mapInArrow(find_anchor_runs, byte_windows.ANCHOR_SCHEMA), "anchors"
    )
    candidates = materialize(_assign_shards(runs, min_bytes, anchor_load), "suspects")
    drop_scratch_tables(runs)
    repeats = _find_repeats(texts, candidates, widths)
    drop_scratch_tables(candidates)
    result_type = to_arrow_type(StructType.fromDDL(_REMOVAL_SCHEMA))

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            (spans and remove_spans(t.as_py(), spans, widths) for t, spans in pairs),
            result_type,
        )

    # Pass null for texts without repeats to avoid serializing them to Python.
    result = remove_spans_udf(when(isnotnull("found"), col("text")), "found")
    cleaned = texts.join(repeats, "doc_id", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce(result["spans"], array()).alias("spans"),
        coalesce(result["kept"], "text").alias("kept"),
        coalesce(result["short_spans"], array()).alias("short_spans"),
    )
    return cleaned if short_bytes else cleaned.drop("short_spans")


def _assign_shards(runs: DataFrame, width: int, anchor_load: int) -> DataFrame:
    """Return runs with a repeated anchor, each with its ``shard`` and a ``split`` flag."""
    location = expr(f"shiftleft(xxhash64(doc_id), 20) | (first DIV {_LOCATION_BYTES})")
    total_bytes = F.sum(col("last") - col("first") + width)
    # Round up to a power of two so that adjacent anchors get the same number of parts.
    num_parts = F.pow(2, ceil(log2(ceil(total_bytes / anchor_load)))).cast("long")
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            F.min(location).alias("place"),
            num_parts.alias("parts"),
        )
        .where("total > 1")
    )
    salt = f"pmod(xxhash64(doc_id, first DIV {byte_windows.WINDOWS_PER_CHUNK}), parts)"
    return skew_join(runs, repeated_anchors, ["anchor"]).selectExpr(
        "doc_id",
        "first",
        "last",
        f"xxhash64(place, parts, {salt}) AS shard",
        "parts > 1 AS split",
    )


def _find_repeats(
    texts: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """Return sorted, possibly overlapping spans as ``found`` for each document with repeats."""
    num_partitions = get_parallelism(texts.sparkSession)
    split_windows = (
        candidates.where("split").agg(expr("sum(last - first + 1)")).first()[0] or 0
    )
    num_buckets = max(
        num_partitions, split_windows * len(widths) // _WINDOWS_PER_BUCKET
    )
    search = partial(byte_windows.search_shards, widths, num_buckets)
    findings = materialize(
        candidates.groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list(struct(first, last, shard, split))) AS runs")
        )
        .join(texts, "doc_id")
        .mapInArrow(
            partial(byte_windows.cut_pieces, max(widths)), byte_windows.FRAGMENT_SCHEMA
        )
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search, byte_windows.FINDING_SCHEMA),
        "findings",
    )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return match_occurrences(num_buckets, bucket)

    cross_part_spans = (
        findings.where("bucket IS NOT NULL")
        .select("bucket", "sightings")
        .groupBy("bucket")
        .applyInArrow(match_bucket, "bucket long, sightings binary")
        .groupBy("bucket")
        .applyInArrow(sighted_spans, byte_windows.SPAN_SCHEMA)
    )
    repeats = materialize(
        findings.where("bucket IS NULL")
        .select("doc_id", "width", "start", "end")
        .union(cross_part_spans)
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(width, start, end))) AS found")),
        "repeats",
    )
    drop_scratch_tables(findings)
    return repeats
