"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from tallyloom.llm import near_duplicates, queries
from tallyloom.llm.minhash import SimilarityConfig, sketch
from tallyloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyloom.llm.prefix_filter import refine_candidate_groups
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    table,
    make_dirty_documents,
)


def make_numbered_words(first, last):
    return " ".join(f"w{n}" for n in range(first, last + 1))


def test_minhash_collisions_estimate_jaccard_similarity():
    texts = [
        make_numbered_words(start, start + 73)
        for n in range(300)
        for start in (1000 * n, 1000 * n + 10)
    ]
    keys = (
        sketch(SimilarityConfig(), pa.array(texts))["keys"]
        .flatten()
        .to_numpy()
        .reshape(300, 2, -1)
    )
    collisions = (keys[:, 0] == keys[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.75, abs=1)
    assert collisions.std() == pytest.approx((128 * 0.75 * 0.25) ** 0.5, abs=0.7)
    assert collisions.min() > SimilarityConfig().min_collisions


def test_rejects_too_few_minhash_coordinates():
    with pytest.raises(ValueError, match="too few"):
        assert SimilarityConfig(coordinates=4).min_collisions


def test_handles_dirty_input_with_edge_cases_ties_and_transitive_matches(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ONE\n", "É", "é", "a b", "b a"],
            start=-5,
        )
    )
    texts[30] = make_near_duplicate(EDGE_CASE_TEXTS[-1], 1, 100)
    # One pair has a Jaccard similarity of exactly 0.75, and the other is just below it.
    texts |= {40: make_numbered_words(1, 79), 41: make_numbered_words(1, 104)}
    texts |= {42: make_numbered_words(201, 278), 43: make_numbered_words(201, 303)}
    texts |= {
        99 - step: make_numbered_words(1000 + 10 * step, 1100 + 10 * step)
        for step in range(30)
    }

    actual = collect_sorted_rows(
        find_near_duplicates(make_dirty_documents(spark, texts))
    )

    assert actual == brute_force.near_duplicates(texts)
    components = {doc_id: component for doc_id, _, component, _ in actual}
    assert [components[doc_id] for doc_id in (30, 41, 43, 99)] == [3, 40, 43, 70]


@pytest.mark.parametrize("block_weight", [5_000, 300_000])
def test_large_groups_with_pairs_near_threshold(spark, block_weight):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = {n: make_near_duplicate(base_text, n, 2 + n % 4) for n in range(150)}
    texts |= {n: f"{passage} {generate_text(n, 4 + n % 25)}" for n in range(200, 300)}
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), block_weight=block_weight)
    )
    assert actual == brute_force.near_duplicates(texts)
    assert 20 < sum(kept for *_, kept in actual) < 200


@pytest.fixture
def planned(monkeypatch):
    """Record, per search, how many shingle sets are assigned to comparison blocks after the first pass."""
    counts = []
    original_open_visits = near_duplicates._open_visits

    def count_assignments(groups_df):
        assignments_df = original_open_visits(groups_df)
        counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(near_duplicates, "_open_visits", count_assignments)
    return counts


def test_templated_documents_are_pruned_from_pairwise_comparison(spark, planned):
    template = generate_text(1, 200)
    # The template is 2/3 or 4/5 of each text's words, so only the injected near duplicates match.
    texts = {
        n: f"{template} {generate_text(10 + n, 50 + 50 * (n % 2))}" for n in range(300)
    }
    texts |= {1000 + n: make_near_duplicate(texts[n], n, 3) for n in range(0, 300, 75)}

    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), block_weight=30_000)
    )

    assert actual == brute_force.near_duplicates(texts)
    assert sum(kept for *_, kept in actual) == 300
    assert sum(planned) <= 8 * 7


def generate_overlapping_documents(count, words_per_passage):
    """Generate documents that each consist of 8 passages sampled from a shared pool of 40."""
    passages = [generate_text(n, words_per_passage) for n in range(40)]
    rng = random.Random(count)
    return {n: " ".join(rng.sample(passages, 8)) for n in range(count)}


def test_block_assignments_scale_near_linearly_with_shared_passages(spark, planned):
    for count in (1_000, 4_000):
        result_df = find_near_duplicates(
            documents(spark, generate_overlapping_documents(count, 40))
        )
        assert result_df.filter("kept").count() == count
    small_run_assignments, large_run_assignments = planned
    assert large_run_assignments < 6 * small_run_assignments


def test_candidate_refinement_preserves_all_similar_pairs(spark):
    rng = random.Random(0)
    passages = [range(10 * n, 10 * n + rng.randint(1, 9)) for n in range(30)]
    shingle_sets = [
        {shingle for passage in rng.sample(passages, 5) for shingle in passage}
        for _ in range(500)
    ]
    shingle_sets += [
        set(rng.sample(sorted(s), -(-3 * len(s) // 4))) for s in shingle_sets[:100]
    ]
    shingle_sets += [s ^ set(rng.sample(range(300), 3)) for s in shingle_sets[100:200]]
    rows = [
        (0, n, n // 2, len(shingles), sorted(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    schema = (
        "group long, doc_id long, component long, n_shingles long, shingles array<long>"
    )
    members_df = table(spark, rows, schema)

    groups = defaultdict(list)
    for member in refine_candidate_groups(
        members_df.drop("shingles"), members_df, 75, 8_200
    ).collect():
        groups[member.group].append(member)

    pairs = (pair for group in groups.values() for pair in permutations(group, 2))
    candidate_pairs = {(a.doc_id, b.doc_id) for a, b in pairs if a.active or b.active}
    similar_pairs = {
        (a, b)
        for a, b in permutations(range(len(shingle_sets)), 2)
        if a // 2 != b // 2
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert (
        len(similar_pairs) > 350
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(shingle_sets) ** 2 / 10
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_dirty_documents(
        spark,
        {
            5: generate_text(1, 99),
            3: make_near_duplicate(generate_text(1, 99), 0, 1),
            7: None,
            8: None,
        },
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(3,), (7,), (8,)]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    actual = collect_sorted_rows(queries.near_duplicates(spark, sample_dir))
    assert actual == brute_force.near_duplicates(sample_texts)
