"""Suffix array and longest common prefix (LCP) construction via the Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), with early termination at a threshold. The text is treated
as cyclic, so its suffixes are its rotations.
"""

import numpy as np

from tallyloom.llm.arrays import ranges

# The alphabet is all byte values plus a separator, so seven symbols fit in a 64-bit sort key.
SEPARATOR = 256
_SYMBOL_BITS, _KEY_SYMBOLS = 9, 7


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least their first ``depth`` symbols.

    Backward extension is exact for strings up to that length, so deeper ties may remain unsorted.
    """
    keys = np.zeros(len(text), np.int64)
    for offset in range(_KEY_SYMBOLS):
        keys = keys << _SYMBOL_BITS | np.roll(text, -offset)
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.empty(len(text), np.int32)
    sorted_depth = _KEY_SYMBOLS
    while sorted_depth < depth:
        classes = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        ranks[order] = classes
        keys = classes << 32 | np.roll(ranks, -sorted_depth)[order]
        # Only ties are reordered, and the stable sort is faster on nearly sorted input.
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        keys = keys[permutation]
        sorted_depth = 2 * sorted_depth
    return order


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``threshold``.

    Suffixes with a given prefix form an interval. Prepending a symbol to the prefix maps that
    symbol's positions in the interval to a new interval (LF mapping). In breadth-first order,
    prefixes of length ``k + 1`` discover exactly the interval ends whose LCP is ``k``, and only
    intervals that discover a new end need to be extended further.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    same_symbol = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    # For each position: its LF mapping and the previous and next occurrence of its symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.append(
        -1, np.where(same_symbol, by_symbol[:-1], -1)
    )
    next_occurrence[by_symbol] = np.append(
        np.where(same_symbol, by_symbol[1:], size), size
    )

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        widths = ends - starts
        positions = ranges(starts, widths)
        is_first = prev_occurrence[positions] < np.repeat(starts, widths)
        is_last = next_occurrence[positions] >= np.repeat(ends, widths)
        # The new intervals do not overlap, so sorting pairs each start with its end.
        targets = lf_mapping[positions]
        starts = np.sort(targets[is_first])
        ends = np.sort(targets[is_last]) + 1
        is_unvisited = lcp[ends] == threshold
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]
