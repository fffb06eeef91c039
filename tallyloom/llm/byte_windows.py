"""Executor-side functions for repeated passage detection; see ``repeated_passages``.

A *window* is a byte string of one of the target widths. A *run* is a sequence of windows that start
at consecutive byte offsets in one document, from ``first`` to ``last``. A longer window is assigned
to the same shard as the shortest window at the same offset.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tallyloom.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    find_run_offsets,
    splitmix64,
    get_string_buffers,
    slice_by_weight,
)
from tallyloom.llm.burrows_wheeler import (
    SEPARATOR,
    compute_lcp_array,
    build_suffix_array,
)

ANCHOR_SCHEMA = "doc_id long, first int, last int, anchor long, occurrences long"
SPAN_SCHEMA = "doc_id long, width int, start int, end int"
FRAGMENT_SCHEMA = (
    "shard long, split boolean, doc_id long, start int, windows int, piece binary"
)
# Each row holds either a span of repeated bytes or packed window occurrences for one bucket.
FINDING_SCHEMA = f"{SPAN_SCHEMA}, bucket long, sightings binary"

# Maximum run length. Very long texts are processed in chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 15

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("digest", "u8", 2),
        ("doc_id", "i8"),
        ("width", "i4"),
        ("start", "i4"),
        ("repeated", "?"),
    ]
)
_SPAN_FIELDS = {"doc_id": "int64", "width": "int32", "start": "int32", "end": "int32"}
_FINDING_ARROW_SCHEMA = pa.schema(
    _SPAN_FIELDS | {"bucket": "int64", "sightings": "binary"}
)
_ANCHORING_BYTES = 1 << 16
_TRANSFORM_BYTES = 1 << 18
_POSITION_BITS = 24
_HASH_BASE = 0x9E3779B97F4A7C15

Batches = Iterable[pa.RecordBatch]
# Maps each distinct (fragment, window count, shard was split) to its (doc_id, start) locations.
FragmentLocations = dict[tuple[bytes, int, bool], list[tuple[int, int]]]


def anchor_runs(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split each text into runs of windows that share an anchor.

    A window's anchor is its minimizer: the quarter-width substring with the smallest hash.
    """
    powers = [
        np.cumprod(np.full(_ANCHORING_BYTES + width, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]
    for batch in batches:
        data, offsets = get_string_buffers(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        chunk_counts = -(-window_counts // WINDOWS_PER_CHUNK)
        row = get_parent_indices(lengths_to_offsets(chunk_counts))
        chunk_offsets = ranges(0, chunk_counts) * WINDOWS_PER_CHUNK
        sizes = (
            np.minimum(window_counts[row] - chunk_offsets, WINDOWS_PER_CHUNK)
            + width
            - 1
        )
        doc_ids, starts = batch["doc_id"].to_numpy()[row], offsets[row] + chunk_offsets

        parts = []
        for group in slice_by_weight(sizes, _ANCHORING_BYTES):
            buffer = np.concatenate(
                [data[a : a + n] for a, n in zip(starts[group], sizes[group])]
            )
            chunk, first, last, *rest = _compute_anchor_runs(
                buffer, lengths_to_offsets(sizes[group]), width, *powers
            )
            shift = chunk_offsets[group][chunk]
            first = (first + shift).astype(np.int32)
            last = (last + shift).astype(np.int32)
            parts.append((doc_ids[group][chunk], first, last, *rest))
        if parts:
            columns = [np.concatenate(column) for column in zip(*parts)]
            yield pa.record_batch(
                columns, ["doc_id", "first", "last", "anchor", "occurrences"]
            )


def _compute_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    width: int,
    powers: np.ndarray,
    inverses: np.ndarray,
) -> tuple[np.ndarray, ...]:
    anchor_length = -(-width // 4)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = splitmix64(
        (prefix_sums[anchor_length:] - prefix_sums[:-anchor_length])
        * inverses[: len(prefix_sums) - anchor_length]
    )

    # Pack the position into the low bits so the minimum also locates the leftmost smallest hash.
    minima = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    num_candidates = width - anchor_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    limits = offsets[1:] - width + 1
    boundaries = np.unique(
        np.concatenate([find_run_offsets(minima), offsets[:-1], limits])
    )
    chunk = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[chunk]
    chunk = chunk[in_bounds]
    firsts = boundaries[:-1][in_bounds]
    lasts = boundaries[1:][in_bounds] - 1
    anchors = hashes[minima[firsts] % 2**_POSITION_BITS].view(np.int64)

    runs = find_run_offsets(chunk, anchors)
    chunk = chunk[runs[:-1]]
    firsts = firsts[runs[:-1]]
    lasts = lasts[runs[1:] - 1]
    chunk_starts = offsets[chunk]
    return (
        chunk,
        firsts - chunk_starts,
        lasts - chunk_starts,
        anchors[runs[:-1]],
        np.diff(runs),
    )


def cut_pieces(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract fragments for each document's sorted ``runs``, merging adjacent runs in one shard."""
    for batch in batches:
        data, offsets = get_string_buffers(batch["text"])
        row = batch["runs"].value_parent_indices().to_numpy()
        fields = batch["runs"].flatten().flatten()
        first, last, shard, split = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        gaps = np.cumsum(first != np.roll(last, 1) + 1)
        merged = find_run_offsets(row, shard, gaps)
        row, first, shard, split = (
            column[merged[:-1]] for column in (row, first, shard, split)
        )
        starts, window_counts = offsets[row] + first, last[merged[1:] - 1] - first + 1
        sizes = np.minimum(window_counts + width - 1, offsets[row + 1] - starts)
        doc_ids = batch["doc_id"].to_numpy()[row]
        for group in slice_by_weight(sizes, 16 * _TRANSFORM_BYTES):
            buffer = np.concatenate(
                [data[a : a + n] for a, n in zip(starts[group], sizes[group])]
            )
            fragments = to_string_array(
                buffer, lengths_to_offsets(sizes[group]), pa.binary()
            )
            metadata = (
                column[group]
                for column in (shard, split, doc_ids, first, window_counts)
            )
            names = ["shard", "split", "doc_id", "start", "windows", "piece"]
            yield pa.record_batch([*metadata, fragments], names)


def search_shards(
    widths: list[int], buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows, a few shards at a time. Input fragments must be sorted by shard."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    locations: FragmentLocations = defaultdict(list)
    size = 0
    for _, shard_rows in groupby(rows, itemgetter(0)):
        for _, split, doc_id, start, num_windows, fragment in shard_rows:
            size += (
                len(fragment) if (fragment, num_windows, split) not in locations else 1
            )
            locations[fragment, num_windows, split].append((doc_id, start))
        if size >= _TRANSFORM_BYTES:
            yield from _search_fragments(locations, widths, buckets)
            locations, size = defaultdict(list), 0
    if locations:
        yield from _search_fragments(locations, widths, buckets)


def _search_fragments(
    locations: FragmentLocations, widths: list[int], buckets: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets([len(fragment) + 1 for fragment, _, _ in locations])
    buffer = b"".join(fragment + b"\0" for fragment, _, _ in locations)
    text = np.frombuffer(buffer, np.uint8).astype(np.int16)
    text[offsets[1:] - 1] = SEPARATOR
    suffix_array = build_suffix_array(text, max(widths))
    lcp = compute_lcp_array(text[suffix_array - 1], max(widths))
    for width in widths:
        substring_ids = np.empty(len(text), np.int64)
        substring_ids[suffix_array] = np.cumsum(lcp < width)
        yield from _find_repeated_windows(
            locations, offsets, substring_ids, width, buckets
        )


def _find_repeated_windows(
    locations: FragmentLocations,
    offsets: np.ndarray,
    substring_ids: np.ndarray,
    width: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the findings for one width, given the ID of the substring starting at each position.

    A fragment's tail overlaps the next run. Windows starting there belong to that run and must not
    be counted here.
    """
    counts = np.clip(
        np.diff(offsets) - width, 0, [num_windows for _, num_windows, _ in locations]
    )
    window_ids = substring_ids[ranges(offsets[:-1], counts)]
    is_repeated = (
        np.bincount(window_ids, np.repeat(list(map(len, locations.values())), counts))[
            window_ids
        ]
        > 1
    )
    representatives = np.empty(len(substring_ids) + 1, np.int64)
    representatives[window_ids] = np.arange(len(window_ids))
    is_representative = representatives[window_ids] == np.arange(len(window_ids))

    spans, occurrence_arrays = [], []
    for window_range, ((fragment, _, split), copies) in zip(
        pairwise(lengths_to_offsets(counts)), locations.items()
    ):
        repeated = is_repeated[slice(*window_range)]
        boundaries = np.flatnonzero(
            np.diff(repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        for first, stop in boundaries.tolist():
            spans += [
                (doc_id, width, pos + first, pos + stop + width - 1)
                for doc_id, pos in copies
            ]
        if split and len(
            starts := np.flatnonzero(is_representative[slice(*window_range)])
        ):
            digests = b"".join(
                xxh3_128_digest(fragment[pos : pos + width]) for pos in starts.tolist()
            )
            occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
            occurrences["digest"] = np.frombuffer(digests, np.uint64).reshape(-1, 2)
            occurrences["doc_id"], occurrences["start"] = (
                copies[0][0],
                copies[0][1] + starts,
            )
            occurrences["width"], occurrences["repeated"] = width, repeated[starts]
            occurrence_arrays.append(occurrences)
    if spans:
        yield _build_findings_batch(dict(zip(_SPAN_FIELDS, zip(*spans))), len(spans))
    if occurrence_arrays:
        occurrences = np.concatenate(occurrence_arrays)
        packed = _pack_occurrences(occurrences, occurrences["digest"][:, 0] % buckets)
        yield _build_findings_batch(packed, len(packed["bucket"]))


def _build_findings_batch(columns: dict, num_rows: int) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _FINDING_ARROW_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_FINDING_ARROW_SCHEMA)


def match_occurrences(buckets: int, bucket: pa.Table) -> pa.Table:
    """Return windows duplicated across shard splits but not yet flagged, bucketed by document."""
    occurrences = _unpack_occurrences(bucket)
    occurrences = occurrences[np.lexsort(occurrences["digest"].T)]
    counts = np.diff(find_run_offsets(*occurrences["digest"].T))
    new_repeats = occurrences[np.repeat(counts > 1, counts) & ~occurrences["repeated"]]
    new_repeats["digest"] = 0
    return pa.table(
        _pack_occurrences(
            new_repeats, splitmix64(new_repeats["doc_id"].astype(np.uint64)) % buckets
        )
    )


def sighted_spans(bucket: pa.Table) -> pa.Table:
    """Collapse each run of consecutive window occurrences into one span."""
    occurrences = _unpack_occurrences(bucket)
    occurrences = occurrences[
        np.lexsort((occurrences["start"], occurrences["width"], occurrences["doc_id"]))
    ]
    runs = find_run_offsets(
        occurrences["doc_id"],
        occurrences["width"],
        occurrences["start"] - np.arange(len(occurrences)),
    )
    firsts = occurrences[runs[:-1]]
    lasts = occurrences[runs[1:] - 1]
    columns = {name: firsts[name].copy() for name in ("doc_id", "width", "start")}
    return pa.table(columns | {"end": lasts["start"] + lasts["width"]})


def _pack_occurrences(
    occurrences: np.ndarray, buckets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack occurrences into one row per bucket to avoid shuffling one row per byte of text."""
    order = np.argsort(buckets)
    runs = find_run_offsets(buckets[order])
    packed = to_string_array(
        occurrences[order].tobytes(), runs * _OCCURRENCE_DTYPE.itemsize, pa.binary()
    )
    return {
        "bucket": pa.array(buckets[order[runs[:-1]]].astype(np.int64)),
        "sightings": packed,
    }


def _unpack_occurrences(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["sightings"].to_pylist()), _OCCURRENCE_DTYPE)


def merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def remove_spans(
    text: bytes, repeated_spans: list[dict[str, int]], widths: list[int]
) -> dict:
    """Remove the spans of the largest width from ``text``.

    Returns the remaining text (``kept``), the removed ``spans``, and the spans of the smallest
    width with their word counts (``short_spans``).
    """
    short_spans, spans = (
        merge_spans([span for span in repeated_spans if span["width"] == width])
        for width in (min(widths), max(widths))
    )
    boundaries = [0, *(span[key] for span in spans for key in ("start", "end")), None]
    remaining_text = b"".join(text[start:end] for start, end in batched(boundaries, 2))
    short_spans = [
        span | {"words": len(text[span["start"] : span["end"]].split())}
        for span in short_spans
    ]
    return {"kept": remaining_text, "spans": spans, "short_spans": short_spans}
