"""Find names within a small edit distance using equi-joins on blocking keys.

Both searches are exact for strings of any length, and neither requires an all-pairs comparison.
Distances are measured in code points.
"""

from itertools import combinations, pairwise, product, starmap
from math import comb

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from tallyloom.operators.bloom import bloom_prefilter
from tallyloom.operators.skew import skew_join
from tallyloom.session import spread
from tallyloom.workspace import materialize

# More blocks give more selective keys, but two edits need about 4.5 * _NUM_BLOCKS^2 keys per label.
_NUM_BLOCKS = 8
# A key shared by more names than this is treated as a hot key.
_MAX_BUCKET_SIZE = 4
# A string of this length has about 300 deletion keys for two edits.
_MAX_SHORT_NAME_LENGTH = 24
_WINDOW_SIZE = 64
# Up to this many keys, shuffling them is faster than building a Bloom filter.
_FEW_KEYS = 1_000_000


def find_fuzzy_matches(
    labels: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Match distinct labels to every upper-cased state name within ``max_distance`` (1 or 2) edits.

    Returns ``label``, ``state`` and ``distance``.
    """
    distance_sql = f"levenshtein(label, upper(state), {max_distance}) AS distance"
    pairs = generate_candidate_pairs(labels, members, max_distance)
    return (
        pairs.selectExpr("label", "state", distance_sql)
        .filter("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    labels: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Generate candidate ``label`` and ``state`` pairs for the edit distance check.

    Short names and labels use symmetric deletion: they get one key for each way of deleting up to
    ``max_distance`` characters. Strings that share a key are near matches.

    Long names would produce too many deletion keys, so they are split into blocks. Each edit
    affects one block, so a name gets one key for each way of masking ``max_distance`` blocks, built
    from the unmasked text. Labels generate the same keys for every possible change in the masked
    blocks' lengths. Names that differ only within the masked blocks can form a hot key. Hot keys
    are excluded from the join, and their masked substrings, which contain all the edits and are
    much shorter, are matched recursively.

    Most keys have no match. A Bloom filter built from the side with fewer keys prunes the other
    side's keys as they are generated, so they are never shuffled, sorted or materialized. Both
    inputs are scanned several times.
    """
    if max_distance not in (1, 2):
        raise ValueError(f"max_distance must be 1 or 2, not {max_distance}")
    names_df = members.selectExpr("state", "upper(state) AS text", "0L AS key")
    labels_df = labels.selectExpr("label", "label AS text", "0L AS key")
    stats = _collect_key_stats(labels_df, names_df, max_distance)
    pairs = _generate_short_name_pairs(labels_df, names_df, stats, max_distance)
    if not stats.long_names:
        return pairs

    # Identify long strings by their hash. A collision only adds an extra candidate pair.
    labels_df = labels_df.withColumn("label", xxhash64("label"))
    names_df = names_df.withColumn("state", xxhash64("state"))
    long_pairs = (
        _generate_long_name_pairs(labels_df, names_df, stats, max_distance)
        .distinct()
        .toDF("label_id", "state_id")
    )
    for col_name, df in {"label": labels, "state": members}.items():
        hash_lookup = df.selectExpr(col_name, f"xxhash64({col_name}) AS {col_name}_id")
        long_pairs = skew_join(long_pairs, hash_lookup, [f"{col_name}_id"])
    return pairs.union(long_pairs.select("label", "state"))


def _generate_short_name_pairs(
    labels_df: DataFrame, names_df: DataFrame, stats: Row, max_distance: int
) -> DataFrame:
    name_keys = _generate_deletion_keys(
        names_df, "state", max_distance, _MAX_SHORT_NAME_LENGTH
    )
    label_keys = _generate_deletion_keys(
        labels_df, "label", max_distance, _MAX_SHORT_NAME_LENGTH + max_distance
    )
    if stats.label_keys > max(stats.name_keys, _FEW_KEYS):
        label_keys = bloom_prefilter(label_keys, name_keys, "key", stats.name_keys)
    elif stats.name_keys > _FEW_KEYS:
        name_keys = bloom_prefilter(name_keys, label_keys, "key", stats.label_keys)
    return _join_on_blocking_key(label_keys, name_keys)


def _generate_long_name_pairs(
    labels_df: DataFrame, names_df: DataFrame, stats: Row, max_distance: int
) -> DataFrame:
    length_in_range = length("text").between(
        _MAX_SHORT_NAME_LENGTH + 1 - max_distance, stats.longest + max_distance
    )
    names_df = _generate_masked_keys(
        names_df.filter(length("text") > _MAX_SHORT_NAME_LENGTH),
        "state",
        max_distance,
        (0,),
    )
    labels_df = _generate_masked_keys(
        labels_df.filter(length_in_range), "label", max_distance, (-1, 0, 1)
    )
    labels_df = bloom_prefilter(
        labels_df, names_df, "key", stats.long_names * comb(_NUM_BLOCKS, max_distance)
    )
    labels_df = materialize(labels_df.distinct(), "label-keys")
    hot_keys = names_df.groupBy("key").count().filter(f"count > {_MAX_BUCKET_SIZE}")
    hot_keys = materialize(
        hot_keys.join(labels_df, "key", "left_semi").select("key"), "crowded-keys"
    )
    pairs = _join_on_blocking_key(
        labels_df, names_df.join(hot_keys, "key", "left_anti")
    )
    if hot_keys.isEmpty():
        return pairs

    names_df = materialize(names_df.join(hot_keys, "key", "left_semi"), "crowded-names")
    labels_df = labels_df.join(hot_keys, "key", "left_semi")
    stats = _collect_key_stats(labels_df, names_df, max_distance)
    pairs = pairs.union(
        _generate_short_name_pairs(labels_df, names_df, stats, max_distance)
    )
    return (
        pairs.union(_generate_long_name_pairs(labels_df, names_df, stats, max_distance))
        if stats.long_names
        else pairs
    )


def _collect_key_stats(
    labels_df: DataFrame, names_df: DataFrame, max_distance: int
) -> Row:
    """Collect each side's maximum deletion key count, the long name count and max name length."""
    key_count_sql = "n + 1" if max_distance == 1 else "n * (n + 1) DIV 2 + 1"
    lengths = labels_df.selectExpr("length(text) AS n", "false AS is_name")
    lengths = lengths.union(names_df.selectExpr("length(text)", "true"))
    return lengths.selectExpr(
        f"nvl(sum(if(is_name AND n <= {_MAX_SHORT_NAME_LENGTH}, {key_count_sql}, 0)), 0) AS name_keys",
        f"nvl(sum(if(NOT is_name AND n <= {_MAX_SHORT_NAME_LENGTH + max_distance}, {key_count_sql}, 0)), 0) AS label_keys",
        f"count_if(is_name AND n > {_MAX_SHORT_NAME_LENGTH}) AS long_names",
        "max(if(is_name, n, 0)) AS longest",
    ).first()


def _generate_deletion_keys(
    df: DataFrame, id_col: str, max_distance: int, max_length: int
) -> DataFrame:
    """Rehash ``key`` with each deletion variant. A position past the end deletes nothing."""
    past_end = "greatest(first, length(text)) + 1"

    def is_run_start(position: str, min_position: str) -> str:
        """Match only the first of repeated characters, as deleting any gives the same string."""
        return f"{position} = {min_position} OR substr(text, {position}, 1) != substr(text, {position} - 1, 1)"

    prefix_sql = "left(text, first - 1) || substr(text, first + 1, second - first - 1)"
    return (
        spread(df.filter(length("text") <= max_length), id_col)
        .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS first")
        .selectExpr(
            "*",
            f"explode(sequence({'first + 1' if max_distance == 2 else past_end}, {past_end})) second",
        )
        .filter(is_run_start("first", "1"))
        .filter(is_run_start("second", "first + 1"))
        .selectExpr(
            id_col, f"xxhash64(key, {prefix_sql} || substr(text, second + 1)) AS key"
        )
    )


def _join_on_blocking_key(label_keys: DataFrame, name_keys: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark ignores explode in size estimates and would broadcast too much.
    return label_keys.join(name_keys.hint("shuffle_merge"), "key").select(
        "label", "state"
    )


def _generate_masked_keys(
    df: DataFrame, id_col: str, max_distance: int, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Emit a rehashed ``key`` and the masked ``text`` for each block mask and length delta."""
    if max_distance == 1:
        masks = [
            (block, block, 0, delta)
            for block in range(_NUM_BLOCKS)
            for delta in length_deltas
        ]
    else:
        masks = [
            (first, second, shift, shift + delta)
            for first, second in combinations(range(_NUM_BLOCKS), 2)
            for shift, delta in product(length_deltas, repeat=2)
        ]

    def block_start_sql(block: str) -> str:
        return f"int(name_length * ({block}) DIV {_NUM_BLOCKS})"

    def substring_sql(begin: str, end: str) -> str:
        return f"substring(text, {begin} + 1, {end} - ({begin}))"

    boundaries = [
        "0",
        block_start_sql("first"),
        f"{block_start_sql('first + 1' if max_distance == 2 else 'first')} + shift",
        f"{block_start_sql('second')} + shift",
        f"{block_start_sql('second + 1')} + growth",
        "length(text)",
    ]
    prefix, first, middle, second, suffix = starmap(substring_sql, pairwise(boundaries))
    masks_sql = ", ".join(map(str, masks))
    return (
        spread(df, id_col)
        .selectExpr(
            "*", f"inline(array({masks_sql})) AS (first, second, shift, growth)"
        )
        .selectExpr("*", "length(text) - growth AS name_length")
        .filter(
            " AND ".join(f"{begin} <= {end}" for begin, end in pairwise(boundaries))
        )
        .selectExpr(
            id_col,
            f"xxhash64(key, name_length, first, second, {prefix}, {middle}, {suffix}) AS key",
            f"{first} || {second} AS text",
        )
    )


def build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges (``node``, ``other``) between ids to connect all spellings one edit apart.

    Two spellings are one edit apart if and only if both have the form *prefix, at most one
    character, suffix* with the same prefix and suffix. Spellings that share both form a clique, so
    linking each to the minimum id yields the same connected components as linking every pair. The
    size of a clique is bounded by the size of the alphabet.

    To keep keys short, long strings are processed in fixed-size windows, and the text outside each
    window is replaced with its hash.
    """
    context_sql = (
        "left(spelling, start), substring(spelling, start + length(window) + 1)"
    )
    keys = (
        spread(spellings, "id")
        .selectExpr("id", "spelling", "explode(array(0, 1)) AS slot")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(spelling) - slot, {_WINDOW_SIZE})) AS start",
        )
        .selectExpr(
            "*", f"substring(spelling, start + 1, {_WINDOW_SIZE - 1} + slot) AS window"
        )
        .selectExpr(
            "*",
            f"if(window = spelling, '', sha2(concat({context_sql}), 256)) AS context",
        )
        .selectExpr("*", "explode(sequence(0, length(window) - slot)) AS at")
        .selectExpr(
            "id AS node",
            "context",
            "start + at AS position",
            "left(window, at) || substring(window, at + slot + 1) AS rest",
        )
    )
    key_window = Window.partitionBy("context", "position", "rest")
    return (
        keys.select("node", F.min("node").over(key_window).alias("other"))
        .filter("node != other")
        .distinct()
    )
