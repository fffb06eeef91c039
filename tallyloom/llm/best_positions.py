"""Top-k retrieval over sorted posting lists using the Best Position Algorithm.

Implements the direct-access variant from Akbarinia, Pacitti and Valduriez, "Best Position
Algorithms for Top-k Queries" (2007). Scoring a document reveals its position in every list. A
list's *best position* is the end of its longest fully seen prefix, and the sum of the impacts at
those positions is an upper bound on the score of any unseen document. This threshold decreases
faster than one based on the last positions read, and no position is read twice.
"""

from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets, ranges, segment_sums


class TopKResult(NamedTuple):
    """The top documents in rank order, their scores, and the number of documents ``scored``."""

    docs: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactOrderedIndex:
    """An inverted index with postings sorted by descending impact. Term and doc IDs start at 0.

    All posting lists share one array. Each ends in a zero-impact sentinel that is never marked seen.
    """

    def __init__(
        self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        by_impact = np.lexsort((-impacts, terms))
        terms = terms[by_impact]
        docs = docs[by_impact]
        impacts = impacts[by_impact]
        lengths = np.bincount(terms)
        self._bounds = lengths_to_offsets(lengths + 1)
        self._docs = np.insert(docs, np.cumsum(lengths), -1)
        self._impacts = np.insert(impacts, np.cumsum(lengths), 0)

        # Forward index for random access: each document's terms and posting positions.
        by_doc = np.argsort(docs, kind="stable")
        self._doc_bounds = lengths_to_offsets(np.bincount(docs))
        self._doc_terms = terms[by_doc]
        self._doc_positions = by_doc + terms[by_doc]

    def top(self, query: np.ndarray, k: int, min_score: int = 1) -> TopKResult:
        """Return the top ``k`` documents that score at least ``min_score``. Query terms may repeat.

        Ties are broken by document ID. The search stops only once the threshold is strictly below
        the k-th score, since an unseen document could otherwise tie and win the tie-break.
        """
        terms, term_counts = np.unique(query, return_counts=True)
        starts = lengths_to_offsets(self._bounds[terms + 1] - self._bounds[terms])
        # ``seen`` covers only the query's posting lists; ``shifts`` maps it to global positions.
        weights, shifts = np.zeros((2, len(self._bounds)), np.int64)
        weights[terms], shifts[terms] = term_counts, self._bounds[terms] - starts[:-1]
        seen = np.zeros(starts[-1], bool)

        top_k = TopKResult(np.empty(0, np.int64), np.empty(0, np.int64), 0)
        step = 1
        while True:
            unseen = np.flatnonzero(~seen)
            first_unseen = np.searchsorted(unseen, starts)
            threshold = (
                term_counts @ self._impacts[unseen[first_unseen[:-1]] + shifts[terms]]
            )
            if threshold < (
                top_k.scores[-1] if len(top_k.scores) == k else max(min_score, 1)
            ):
                return top_k

            read_counts = np.minimum(np.diff(first_unseen) - 1, step)
            read_positions = unseen[ranges(first_unseen[:-1], read_counts)] + np.repeat(
                shifts[terms], read_counts
            )
            docs = np.unique(self._docs[read_positions])
            sizes = self._doc_bounds[docs + 1] - self._doc_bounds[docs]
            entries = ranges(self._doc_bounds[docs], sizes)
            matches = np.flatnonzero(weights[self._doc_terms[entries]])
            matched_terms = self._doc_terms[entries[matches]]
            positions = self._doc_positions[entries[matches]]
            seen[positions - shifts[matched_terms]] = True
            match_offsets = np.searchsorted(matches, lengths_to_offsets(sizes))
            scores = segment_sums(
                weights[matched_terms] * self._impacts[positions], match_offsets
            )

            top_k = _merge_top_k(top_k, docs, scores, k, min_score)
            step = 2 * step


def _merge_top_k(
    top_k: TopKResult, docs: np.ndarray, scores: np.ndarray, k: int, min_score: int
) -> TopKResult:
    num_scored = top_k.scored + len(docs)
    meets_min_score = scores >= min_score
    docs = np.concatenate([top_k.docs, docs[meets_min_score]])
    scores = np.concatenate([top_k.scores, scores[meets_min_score]])
    order = np.lexsort((docs, -scores))[:k]
    return TopKResult(docs[order], scores[order], num_scored)
