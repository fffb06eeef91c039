"""Bloom filter pruning of rows that cannot match, applied before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

# A key sets one bit in each word of one block. 12 bits per key gives a 0.5% false positive rate.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_BITS_PER_KEY = 12
# The filter is capped at 32 MB. Below 4 bits per key, it would prune too few rows.
_MAX_BLOCKS = 1 << 19
_MAX_KEYS = _MAX_BLOCKS * _BLOCK_BITS // 4


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, expected_keys: int
) -> DataFrame:
    """Keep the ``probe_df`` rows whose ``join_key`` is in ``build_df``, plus some false positives.

    The build-side keys are aggregated into a split-block Bloom filter, which is broadcast so the
    probe side is not shuffled. The filter size is capped: if ``expected_keys`` is too large, all
    rows are returned. An inaccurate estimate affects performance but never drops a matching row.
    The join key must have the same type on both sides.
    """
    if expected_keys > _MAX_KEYS:
        return probe_df
    bloom_df, join_condition = _build_bloom_filter(build_df, join_key, expected_keys)
    return probe_df.join(bloom_df, join_condition).drop(*bloom_df.columns)


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str, expected_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into the rows ``bloom_prefilter`` keeps and the definite non-matches.

    Only the former need to go through an outer join; the rest can be processed without a shuffle.
    """
    if expected_keys > _MAX_KEYS:
        return probe_df, probe_df.limit(0)
    bloom_df, join_condition = _build_bloom_filter(build_df, join_key, expected_keys)
    joined_df = probe_df.join(bloom_df, join_condition, "left")
    might_match = isnotnull("filter_block")
    return joined_df.filter(might_match).drop(*bloom_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _build_bloom_filter(
    build_df: DataFrame, join_key: str, expected_keys: int
) -> tuple[DataFrame, Column]:
    """Return the filter blocks with a broadcast hint, and the join condition testing membership."""
    num_blocks = min(expected_keys * _BITS_PER_KEY // _BLOCK_BITS + 1, _MAX_BLOCKS)
    block_index_sql = f"pmod(hash({join_key}), {num_blocks})"
    bit_masks = {
        f"filter_word_{word}": f"shiftleft(1L, int(shiftright(xxhash64({join_key}), {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom_df = build_df.groupBy(expr(f"{block_index_sql} AS filter_block")).agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    )
    predicates = [
        f"filter_block = {block_index_sql}",
        *(f"{word} & {mask} != 0" for word, mask in bit_masks.items()),
    ]
    return broadcast(bloom_df), expr(" AND ".join(predicates))
