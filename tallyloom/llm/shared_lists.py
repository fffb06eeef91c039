"""Exact maximum inner-product search with one sorted candidate list per cluster of anchors.

Uses the index from Abuzaid, Sethi, Bailis and Zaharia, "To Index or Not to Index" (2019). All
anchors in a cluster lie within some angle of its centroid, so a candidate's angle to the centroid
gives an upper bound on its score with any of them. Candidates are sorted by this bound once. Each
anchor scans the list and stops early when the bound, times its norm, is too low to affect the top k.

A *band* is one query for an anchor: its top-k candidates with scores from ``low`` to ``high``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import get_list_buffers, find_run_offsets

# Exclusive upper bound on the absolute value of a score.
SCORE_LIMIT = 1 << 62

_NO_SCORE = np.iinfo(np.int64).min
_CLUSTER_SIZE = 64
_MAX_BANDS_PER_BATCH = 512
_FIRST_STRIDE, _LONGEST_STRIDE = 64, 1024
# Safety margin added to each cosine. Much larger than any floating-point rounding error.
_MARGIN = 1e-5


class QuantizedVectors:
    """Integer vectors sorted by id and zero-padded to a common width."""

    def __init__(self, rows: pa.Table, width: int = 0) -> None:
        self.rows = rows.sort_by("vec_id")
        self.ids = self.rows["vec_id"].to_numpy()
        values, offsets = get_list_buffers(self.rows["vector"].combine_chunks())
        value_mask = (
            np.arange(np.diff(offsets).max(initial=width)) < np.diff(offsets)[:, None]
        )
        self.exact = np.zeros(value_mask.shape, np.int64)
        self.exact[value_mask] = values
        self.floats = self.exact.astype(np.float64)
        self.norms = np.linalg.norm(self.floats, axis=1)

    def cosines(
        self, direction: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return cosine similarities to ``direction``. Zero vectors get 1, as they always score 0."""
        norms = self.norms[rows] * (np.linalg.norm(direction) or 1)
        products = self.floats[rows] @ direction
        return np.divide(
            products, norms, out=np.ones(len(norms)), where=norms > 0
        ).clip(-1, 1)


class ScoreBands(NamedTuple):
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def cluster_anchors(anchors: pa.Table) -> pa.Table:
    """Add a ``cluster`` column, using farthest-first seeding to keep the angular radius small."""
    vectors = QuantizedVectors(anchors)
    max_cosines = np.where(vectors.norms > 0, -2.0, 1.0)
    clusters = np.zeros(len(anchors), np.int32)
    for cluster in range(-(-len(anchors) // _CLUSTER_SIZE)):
        cosines = vectors.cosines(vectors.floats[max_cosines.argmin()])
        clusters[cosines > max_cosines] = cluster
        max_cosines = np.maximum(max_cosines, cosines)
    return vectors.rows.append_column("cluster", pa.array(clusters))


class ShardSearch:
    """Top-k search of a candidate shard for the ``bands`` of clustered anchors.

    Eligible candidates have the anchor's label if ``same_label`` is true, and a different label
    otherwise. Self-matches are excluded. ``products`` counts the inner products computed so far.
    """

    def __init__(
        self, candidates: pa.Table, anchors: pa.Table, k: int, same_label: bool
    ) -> None:
        tables = (candidates, anchors)
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in tables
        )
        self._candidates, self._anchors = (
            QuantizedVectors(table, width) for table in tables
        )
        self._k = k
        self._same_label = same_label
        self.products = 0

        labels = [
            side.rows["label"].combine_chunks()
            for side in (self._candidates, self._anchors)
        ]
        label_ids = pc.dictionary_encode(pa.concat_arrays(labels)).indices.to_numpy()
        self._candidate_labels, self._anchor_labels = np.split(
            label_ids, [len(candidates)]
        )

        max_score = self._candidates.norms.max(initial=0) * self._anchors.norms.max(
            initial=0
        )
        if max_score >= SCORE_LIMIT:
            raise ValueError(
                "the vectors are too long for 64-bit scores; use a smaller scale"
            )
        # Floating point is much faster, and is exact as long as no partial sum needs rounding.
        self._floats_are_exact = max_score < 2**52

    def results(self) -> pa.Table:
        """Return each band's top k as ``anchor_id``, band ``tag``, ``vec_id`` and ``score``."""
        band_lists = self._anchors.rows["bands"].combine_chunks()
        flat_bands = band_lists.flatten()
        anchor_idx = band_lists.value_parent_indices().to_numpy()
        bands = ScoreBands(
            anchor_idx,
            flat_bands.field("low").to_numpy(),
            flat_bands.field("high").to_numpy(),
        )
        rows, scores = np.empty((2, len(flat_bands), self._k), np.int64)
        for batch, order, bounds in self._shared_lists(anchor_idx):
            rows[batch], scores[batch] = self._walk(
                ScoreBands(*(b[batch] for b in bands)), order, bounds
            )
        band_idx, rank = np.nonzero(scores != _NO_SCORE)
        return pa.table(
            {
                "anchor_id": self._anchors.ids[anchor_idx[band_idx]],
                "tag": flat_bands.field("tag").take(band_idx),
                "vec_id": self._candidates.ids[rows[band_idx, rank]],
                "score": scores[band_idx, rank],
            }
        )

    def _shared_lists(self, anchor_idx: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of bands with their cluster's candidate order and descending bounds."""
        anchors = self._anchors
        candidates = self._candidates
        clusters = anchors.rows["cluster"].to_numpy()[anchor_idx]
        by_cluster = np.argsort(clusters, kind="stable")
        for bands in np.split(by_cluster, find_run_offsets(clusters[by_cluster])[1:])[
            :-1
        ]:
            members = np.unique(anchor_idx[bands])
            centroid = (1 / np.maximum(anchors.norms[members], 1)) @ anchors.floats[
                members
            ]
            max_angle = np.arccos(anchors.cosines(centroid, members).min())
            min_angles = np.maximum(
                np.arccos(candidates.cosines(centroid)) - max_angle, 0
            )
            bounds = candidates.norms * (np.cos(min_angles) + _MARGIN)
            order = np.argsort(-bounds, kind="stable")
            for start in range(0, len(bands), _MAX_BANDS_PER_BATCH):
                yield bands[start : start + _MAX_BANDS_PER_BATCH], order, bounds[order]

    def _walk(
        self, bands: ScoreBands, order: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each band's top-k candidate rows and scores, scanning all bands in lockstep."""
        top_k = rows, scores = np.full((2, len(bands.anchor), self._k), _NO_SCORE)
        active = np.flatnonzero(bands.low <= bands.high)
        start, stride = 0, _FIRST_STRIDE
        while start < len(order):
            thresholds = np.maximum(bands.low[active], scores[active, -1])
            can_improve = (
                self._anchors.norms[bands.anchor[active]] * bounds[start] >= thresholds
            )
            if not len(active := active[can_improve]):
                break
            block = order[start : start + stride]
            block_scores = self._scores(bands.anchor[active], block)
            in_range = (block_scores >= thresholds[can_improve, None]) & (
                block_scores <= bands.high[active, None]
            )
            band_idx, block_idx = np.divmod(np.flatnonzero(in_range), len(block))
            hits = band_idx, block[block_idx], block_scores[band_idx, block_idx]
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], *hits
            )
            start = start + stride
            stride = min(2 * stride, _LONGEST_STRIDE)
        return top_k

    def _scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        unique_anchors, inverse = np.unique(anchors, return_inverse=True)
        self.products += len(unique_anchors) * len(rows)
        if self._floats_are_exact:
            products = (
                self._anchors.floats[unique_anchors] @ self._candidates.floats[rows].T
            )
        else:
            products = (
                self._anchors.exact[unique_anchors] @ self._candidates.exact[rows].T
            )
        labels_match = (
            self._anchor_labels[unique_anchors, None] == self._candidate_labels[rows]
        )
        ids_differ = (
            self._anchors.ids[unique_anchors, None] != self._candidates.ids[rows]
        )
        eligible = labels_match & ids_differ if self._same_label else ~labels_match
        return np.where(eligible, products.astype(np.int64), _NO_SCORE)[inverse]


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    hit_bands: np.ndarray,
    hit_rows: np.ndarray,
    hit_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into each band's current top k, breaking ties by lowest row index."""
    num_bands, k = rows.shape
    may_qualify = (hit_scores > scores[hit_bands, -1]) | (
        hit_rows < rows[hit_bands, -1]
    )
    hit_bands = np.concatenate(
        [np.repeat(np.arange(num_bands), k), hit_bands[may_qualify]]
    )
    hit_rows = np.append(rows, hit_rows[may_qualify])
    hit_scores = np.append(scores, hit_scores[may_qualify])
    order = np.lexsort((hit_rows, ~hit_scores, hit_bands))
    top_idx = order[
        np.searchsorted(hit_bands[order], np.arange(num_bands))[:, None] + np.arange(k)
    ]
    return hit_rows[top_idx], hit_scores[top_idx]
