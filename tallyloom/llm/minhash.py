"""Shingling, MinHash signatures and similarity search within a single block."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise
from math import comb
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_list_buffers,
    get_parent_indices,
    ranges,
    find_run_offsets,
    splitmix64,
    segment_sums,
)
from tallyloom.llm.batches import Columns
from tallyloom.llm.words import CASE_INSENSITIVE, tokenize

SHINGLE_SET_SCHEMA = "shingles array<bigint>"
SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, keys array<bigint>"

# Number of low bits in a key that store the MinHash value. The high bits store the coordinate index.
_VALUE_BITS = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Sets are similar if their Jaccard similarity is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 128
    # False negative probability for a pair at the threshold. It is much lower for more similar pairs.
    miss_chance: float = 1e-7

    @cached_property
    def min_collisions(self) -> int:
        """Minimum matching coordinates for similar sets, with error at most ``miss_chance``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        if not (
            collisions := sum(
                probability <= self.miss_chance for probability in binomial_cdf
            )
        ):
            raise ValueError("too few coordinates for this similarity and miss_chance")
        return collisions


def shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
    """
    shingle_size = similarity.shingle_words
    words = tokenize(texts, CASE_INSENSITIVE)
    terms = words.terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))[
        words.numbers
    ]

    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    hashes = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = splitmix64(shingles[:-1]) + hashes[offset:]
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    shingles = splitmix64(
        shingles[ranges(lengths_to_offsets(lengths + padding)[:-1], counts)]
    )

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_starts = find_run_offsets(shingles, get_parent_indices(offsets))[:-1]
    return {
        "shingles": to_list_array(
            shingles[run_starts].view(np.int64), np.searchsorted(run_starts, offsets)
        )
    }


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    """Compute the size, digest and MinHash keys of each text's shingle set.

    Non-empty sets get one key per coordinate, and empty sets get none.
    """
    shingles, offsets = get_list_buffers(shingle_sets(similarity, texts)["shingles"])
    shingles, sizes = shingles.view(np.uint64), np.diff(offsets)
    starts = offsets[:-1][sizes > 0]

    coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
    # Multiplying by an odd number permutes the hashes.
    factors = splitmix64(coordinates + 1) | 1
    min_hashes = np.column_stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
    )
    keys = coordinates << _VALUE_BITS | min_hashes & (2**_VALUE_BITS - 1)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return {
        "n_shingles": sizes,
        "set_digest": pa.array(digests, pa.binary()),
        "keys": to_list_array(
            keys.ravel().view(np.int64),
            lengths_to_offsets((sizes > 0) * len(coordinates)),
        ),
    }


def link_block(similarity: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Return edges that merge each probe row's ``component`` with those of similar indexed rows.

    Rows flagged ``resident`` are indexed, and rows flagged ``probes`` query the index. ``keys``
    must be sorted rarest first. Candidates come only from the short posting lists of the prefix
    keys. Long posting lists are skipped, and their collisions are counted for those candidates
    only. Candidates already in the same component are also skipped, so a cluster of near-duplicates
    needs about one exact comparison and produces about one edge per member.
    """
    block = block.sort_by(
        [("resident", "descending"), ("doc_id", "ascending")]
    ).combine_chunks()
    sets = _ShingleSets(block["shingles"].chunk(0), similarity.min_percent)
    keys, key_offsets = get_list_buffers(block["keys"].chunk(0))
    prefix_ends = key_offsets[1:] - similarity.min_collisions + 1
    # Keys unique to one document are absent. Fill them with a per-row sentinel so they never match.
    signatures = np.repeat(
        -1 - np.arange(len(block))[:, None], similarity.coordinates, axis=1
    )
    signatures[get_parent_indices(key_offsets), keys >> _VALUE_BITS] = keys

    components = block["component"].to_numpy()
    labels = components.copy()
    postings = defaultdict(int)
    row_flags = zip(block["resident"].to_pylist(), block["probes"].to_pylist())
    for row, (is_indexed, is_probe) in enumerate(row_flags):
        prefix = keys[key_offsets[row] : prefix_ends[row]].tolist()
        if is_probe and (
            candidate_mask := reduce(or_, (postings.get(key, 0) for key in prefix))
        ):
            candidates = _find_set_bits(candidate_mask)
            candidates = candidates[
                (labels[candidates] != labels[row])
                & sets.could_be_similar(row, candidates)
            ]
            collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
            meets_threshold = collisions >= similarity.min_collisions
            for candidate in candidates[meets_threshold][
                np.argsort(-collisions[meets_threshold])
            ].tolist():
                if labels[candidate] != labels[row] and sets.are_similar(
                    row, candidate
                ):
                    min_label, max_label = sorted((labels[row], labels[candidate]))
                    labels[labels == max_label] = min_label
        if is_indexed:
            for key in prefix:
                postings[key] |= 1 << row
    is_relabeled = labels != components
    return pa.table({"node": components[is_relabeled], "other": labels[is_relabeled]})


class _ShingleSets:
    """Jaccard similarity checks over the shingle sets of a block."""

    def __init__(self, sets: pa.Array, min_percent: int) -> None:
        shingles, offsets = get_list_buffers(sets)
        self._sets = np.split(shingles.view(np.uint64), offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._min_percent = min_percent
        shingle_ids = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
        self._shared = segment_sums(np.bincount(shingle_ids)[shingle_ids] > 1, offsets)

    def could_be_similar(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Check an upper bound on similarity, based on the shingles that occur in multiple sets.

        This prunes documents that share a template but are otherwise different.
        """
        return self._suffices(
            np.minimum(self._shared[row], self._shared[other_rows]), row, other_rows
        )

    def are_similar(self, row: int, other_row: int) -> bool:
        left = self._sets[row]
        right = self._sets[other_row]
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self._suffices(overlap, row, other_row)

    def _suffices(
        self, overlap: np.ndarray | int, row: int, other_rows: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self._min_percent * (
            self._sizes[row] + self._sizes[other_rows] - overlap
        )


def _find_set_bits(mask: int) -> np.ndarray:
    packed = np.frombuffer(
        mask.to_bytes(mask.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
