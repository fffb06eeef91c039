"""Test edit-distance joins and variant grouping against brute force on synthetic names."""

import subprocess
import sys
from collections import defaultdict
from pathlib import Path
from random import Random
from string import ascii_uppercase

import pytest

from tallyloom.operators.components import connected_components
from tallyloom.operators.similarity import generate_candidate_pairs, find_fuzzy_matches
from tallyloom.quality.names import name_variant_groups
from tests.builders import make_df
from tests.compare import collect_sorted_rows

LETTERS = "ABÉ\U00020000"


def edit_distance(a, b, limit):
    """Return the Levenshtein distance, or some value above ``limit`` if the distance exceeds it."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not limit:
        return max(len(a), len(b))
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.choice([0, len(text), rng.randrange(len(text) + 1), 62, 63, 64])
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.fixture(scope="module")
def names():
    """Return canonical names of 1 to 300 characters and variants with up to three typos."""
    rng = Random(3)
    lengths = [*range(1, 28), 63, 64, 65, 127, 128, 300] * 2
    canonical = sorted({"".join(rng.choices(LETTERS, k=length)) for length in lengths})
    variants = {
        add_typos(rng, name, num_edits)
        for name in canonical
        for num_edits in (0, 1, 1, 1, 2, 2, 2, 3)
    }
    return canonical, sorted(variants | {""})


def find_connected_components(edges):
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = defaultdict(set)
    for edge in edges:
        merged = set(edge).union(*(components[node] for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    "limit, pruned", [(1, None), (2, None), (1, "names"), (2, "labels")]
)
def test_fuzzy_matches_equal_brute_force_pairs(
    spark, names, limit, pruned, monkeypatch
):
    states, labels = reversed(names) if pruned == "names" else names
    if pruned:
        monkeypatch.setattr("tallyloom.operators.similarity._FEW_KEYS", 0)
    pairs = ((a, b, edit_distance(a, b, limit)) for a in labels for b in states)
    matches_df = find_fuzzy_matches(
        make_df(spark, zip(labels), "label string"),
        make_df(spark, zip(states), "state string"),
        limit,
    )
    assert collect_sorted_rows(matches_df) == [
        pair for pair in pairs if pair[2] <= limit
    ]


def make_shared_prefix_names(spark, count, alphabet):
    """Build names that differ only in an eight-character suffix, and variants with typos in it."""
    rng = Random(count)
    prefix = "GREATER NORTHERN HIGHLANDS COUNCIL " * 2
    suffixes = sorted({"".join(rng.choices(alphabet, k=8)) for _ in range(count)})
    canonical = [prefix + suffix for suffix in suffixes]
    variants = sorted(
        {prefix + add_typos(rng, suffix, rng.randint(1, 3)) for suffix in suffixes}
    )
    dfs = make_df(spark, zip(variants), "label string"), make_df(
        spark, zip(canonical), "state string"
    )
    return variants, canonical, dfs


@pytest.mark.parametrize("limit", [1, 2])
def test_skewed_blocking_keys_do_not_drop_matches(spark, limit):
    variants, canonical, dfs = make_shared_prefix_names(spark, 150, "AB")
    pairs = (
        (a, b, edit_distance(a[60:], b[60:], limit))
        for a in variants
        for b in canonical
    )
    assert collect_sorted_rows(find_fuzzy_matches(*dfs, limit)) == [
        pair for pair in pairs if pair[2] <= limit
    ]


def test_candidates_grow_linearly_under_a_long_shared_prefix(spark):
    (small_count, _), (large_count, distinct_count) = (
        generate_candidate_pairs(
            *make_shared_prefix_names(spark, count, ascii_uppercase)[2], 2
        )
        .selectExpr("count(*)", "count(DISTINCT label, state)")
        .first()
        for count in (1_000, 4_000)
    )
    assert (
        3 * small_count < large_count < 5 * small_count and distinct_count < 2 * 4_000
    )


SMALL_HEAP_SCRIPT = """
from tallyloom.session import build_session
from tests.test_similarity import test_candidates_grow_linearly_under_a_long_shared_prefix as run
settings = {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "8"}
run(build_session("local[8]", settings))
"""


def test_candidate_generation_fits_in_small_heap_with_eight_tasks():
    command = [sys.executable, "-c", SMALL_HEAP_SCRIPT]
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]


def test_variant_groups_are_connected_components_of_single_edits(spark, names):
    canonical, variants = names
    spellings = sorted({*canonical, *variants} - {""})
    groups = find_connected_components(
        (a, b) for a in spellings for b in spellings if edit_distance(a, b, 1) <= 1
    )
    expected = []
    for spelling in spellings:
        group = groups[spelling]
        states = sorted(group & set(canonical))
        matched_state = states[0] if len(states) == 1 else None
        expected.append((spelling, min(group), len(group), len(states), matched_state))

    groups_df = name_variant_groups(
        make_df(spark, zip([*variants, None]), "name string"),
        make_df(spark, zip(canonical), "state string"),
    )
    assert collect_sorted_rows(groups_df) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        *(tuple(rng.choices(range(1000, 1200), k=2)) for _ in range(120)),
    ]
    roots = {
        node: min(component)
        for node, component in find_connected_components(edges).items()
    }
    components_df = connected_components(
        make_df(spark, edges * 2, "node bigint, other bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
