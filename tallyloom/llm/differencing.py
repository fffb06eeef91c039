"""Fixed-capacity bin packing using Karmarkar and Karp's multiway differencing method (1982)."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of an item: ``size`` units starting at offset ``skipped``."""

    size: int
    item: int
    skipped: int = 0


# A bin's total load and the pieces it contains.
Bin = tuple[int, list[Piece]]

# Close the full bins and repack the rest when at least one in this many bins is full.
_MIN_YIELD = 16


def difference(pieces: list[Piece], num_bins: int) -> list[Bin]:
    """Partition pieces into at most ``num_bins`` balanced bins, sorted by ascending load.

    Each piece starts in its own partition, with all other bins empty. The two partitions with the
    largest load spread are merged, pairing the heaviest bins of one with the lightest of the other
    so that their imbalances cancel. A partition is a heap of only its non-empty bins, so the cost
    of a merge is proportional to the smaller side.
    """
    partitions = [(-p.size, i, p.size, [(p.size, [p])]) for i, p in enumerate(pieces)]
    heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, bins = heappop(partitions)
        _, _, other_max_load, other_bins = heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins, max_load = other_bins, bins, other_max_load
        other_bins.sort()
        # The heaviest of the other bins are paired with empty bins, so they are left unchanged.
        for i in reversed(range(len(bins) + len(other_bins) - num_bins)):
            load, contents = heappop(bins)
            contents += other_bins[i][1]
            other_bins[i] = load + other_bins[i][0], contents
        for other_bin in other_bins:
            heappush(bins, other_bin)
            max_load = max(max_load, other_bin[0])
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, bins))
    return sorted(partitions[0][3]) if partitions else []


def pack_bins(sizes: list[int], capacity: int, max_padding: float) -> list[list[Piece]]:
    """Pack items no larger than ``capacity`` into bins with little padding.

    Never uses more bins than if all but one left a ``max_padding`` fraction of their capacity
    unused. Differencing starts with the minimum bin count that could hold everything and increases
    it whenever a bin overflows. Along the way, full bins are closed and the remaining pieces are
    repacked. Overflowing bins are split only if the bin count would otherwise exceed the limit.
    """
    min_load = ceil(capacity * (1 - max_padding))
    max_bins = -(-sum(sizes) // min_load)
    closed_bins = [
        [Piece(size, item)] for item, size in enumerate(sizes) if size == capacity
    ]
    pieces = [Piece(size, item) for item, size in enumerate(sizes) if size < capacity]
    while pieces:
        for bins in _iter_growing_bin_batches(
            pieces, capacity, max_bins - len(closed_bins)
        ):
            if bins[-1][0] <= capacity:
                return closed_bins + [contents for _, contents in bins]
            num_full = sum(min_load <= load <= capacity for load, _ in bins)
            if num_full * _MIN_YIELD >= len(bins):
                break
        else:
            bins = [
                part
                for _, contents in bins
                for part in _split_overflow(contents, capacity)
            ]
        closed_bins += [
            contents for load, contents in bins if min_load <= load <= capacity
        ]
        pieces = [
            p
            for load, contents in bins
            if not min_load <= load <= capacity
            for p in contents
        ]
    return closed_bins


def _iter_growing_bin_batches(
    pieces: list[Piece], capacity: int, max_bins: int
) -> Iterator[list[Bin]]:
    """Yield packings of up to ``max_bins`` bins, each adding enough bins for the last overflow."""
    num_bins = 0
    overflow = sum(piece.size for piece in pieces)
    while num_bins < max_bins:
        num_bins = min(num_bins + ceil(overflow / capacity), max_bins)
        yield (bins := difference(pieces, num_bins))
        overflow = sum(max(load - capacity, 0) for load, _ in bins)


def _split_overflow(pieces: list[Piece], capacity: int) -> list[Bin]:
    """Split a bin into the part that fits and the overflow. The largest pieces overflow first."""
    packed, overflow, remaining = [], [], capacity
    for size, item, offset in sorted(pieces):
        if packed_size := min(size, remaining):
            packed.append(Piece(packed_size, item, offset))
        if packed_size < size:
            overflow.append(Piece(size - packed_size, item, offset + packed_size))
        remaining -= packed_size
    return [(sum(piece.size for piece in part), part) for part in (packed, overflow)]
