"""A positional inverted index stored as a table, with exact phrase and proximity search.

The corpus is split into *segments* of a few megabytes, and each row holds one term's positions in
one segment. As a result, frequent terms have many short posting lists instead of one huge one,
building postings needs no shuffle, and new documents are indexed by appending rows. Each segment
also has a header row with a null term, which lists its documents and their start positions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    translate,
)

from tallyloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_list_buffers,
    get_parent_indices,
    ranges,
    find_run_offsets,
    slice_by_weight,
)
from tallyloom.llm.batches import sanitized_text, split_batches
from tallyloom.llm.documents import select_document_texts
from tallyloom.llm.words import ALPHANUMERIC, tokenize
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize

INDEX_SCHEMA = "segment long, term string, frequency long, positions array<int>, doc_ids array<long>"
MATCH_SCHEMA = (
    "doc_id long, phrase_id string, spans array<struct<start: int, end: int>>"
)

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_CANDIDATES_PER_BATCH = 1 << 19


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms: runs of digits, a-z and non-ASCII characters."""
    lowered = translate(
        make_valid_utf8(text), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return coalesce(regexp_extract_all(lowered, lit(_TERM_PATTERN), 0), array())


def build_index(docs: DataFrame, segment_bytes: int = 4 << 20) -> DataFrame:
    """Build the postings for every word of every document. Materialize them before searching.

    A null text has no words, and a text larger than a segment gets its own segment. Rows with a
    null id are dropped, rows that share an id are treated as one document, and other columns are
    not read. Empty input returns no rows.
    """
    texts = select_document_texts(docs).select("doc_id", sanitized_text())
    return texts.mapInArrow(partial(_build_postings, segment_bytes), INDEX_SCHEMA)


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of every indexed document."""
    ends = expr("slice(positions, 2, size(doc_ids))").alias("ends")
    return (
        index.filter("term IS NULL")
        .select(inline(arrays_zip("doc_ids", "positions", ends)))
        .filter("doc_ids IS NOT NULL")
        .selectExpr("doc_ids AS doc_id", "bigint(ends - positions) AS n_words")
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_phrases: int = 200_000
) -> DataFrame:
    """Return one row per document and matching ``phrase_id``, with the ``spans`` of the matches.

    ``phrases`` has a ``phrase_id``, which may be null or non-unique, and ``words`` from
    ``extract_terms``. A match contains those words in order, with at most ``slop`` intervening
    words in total. Each start is reported with its nearest end; spans are sorted, zero-based,
    end-exclusive word offsets. An empty phrase matches nothing.

    There is no limit on the number of phrases. They are hash-partitioned into blocks of about
    ``block_phrases``, and each phrase is routed to the segments that contain its two rarest words.
    A task therefore processes one block's phrases and their postings in one segment.
    """
    phrases = phrases.filter("size(words) > 0").selectExpr(
        "string(phrase_id) AS phrase_id", "words"
    )
    num_blocks = phrases.count() // block_phrases + 1
    phrase_terms = phrases.selectExpr(
        "*",
        f"int(pmod(xxhash64(words), {num_blocks})) AS block",
        "explode(array_distinct(words)) term",
    )
    terms = materialize(phrase_terms.select("term", "block").distinct(), "terms")
    postings = skew_join(index, terms, ["term"])
    routed_phrases = _route_phrases_to_segments(
        phrase_terms, materialize(postings.drop("positions", "doc_ids"), "places")
    )
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    headers = index.filter("term IS NULL").withColumn("block", block_ids)

    def search(segment_rows: pa.Table, segment_phrases: pa.Table) -> pa.Table:
        return _search_segment(segment_rows, segment_phrases, slop)

    return (
        postings.unionByName(headers)
        .groupBy("segment", "block")
        .cogroup(routed_phrases.groupBy("segment", "block"))
        .applyInArrow(search, MATCH_SCHEMA)
    )


def _route_phrases_to_segments(
    phrase_terms: DataFrame, term_segments: DataFrame
) -> DataFrame:
    """Return one row per phrase and candidate ``segment``, looked up by its two rarest terms."""
    frequencies = term_segments.groupBy("term", "block").agg(
        F.sum("frequency").alias("frequency")
    )
    phrases = materialize(
        skew_join(phrase_terms, frequencies, ["term", "block"], "left")
        .groupBy("phrase_id", "words", "block")
        .agg(expr("sort_array(collect_set(struct(frequency, term))).term AS terms"))
        .withColumns(
            {"rarest": expr("terms[0]"), "term": expr("nvl(get(terms, 1), terms[0])")}
        )
        .drop("terms"),
        "phrases",
    )
    join_keys = ["rarest", "term", "block"]
    rarest_segments = term_segments.withColumnRenamed("term", "rarest").drop(
        "frequency"
    )
    routes = skew_join(
        rarest_segments, phrases.select(join_keys).distinct(), ["rarest", "block"]
    )
    return skew_join(
        routes.join(term_segments, ["term", "block", "segment"], "left_semi"),
        phrases,
        join_keys,
    )


def _build_postings(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in split_batches(batches, segment_bytes):
        words = tokenize(segment["text"], ALPHANUMERIC)
        entries = np.sort(
            words.numbers.astype(np.int64) << 32 | np.arange(len(words.numbers))
        )
        lengths = np.append(np.bincount(words.numbers), len(words.bounds))
        doc_id_offsets = np.append(np.zeros(len(lengths)), len(segment))
        yield pa.record_batch(
            {
                "segment": pa.repeat(segment["doc_id"][0], len(lengths)),
                "term": pa.concat_arrays([words.terms, pa.nulls(1, pa.string())]),
                "frequency": lengths,
                "positions": to_list_array(
                    np.append(entries, words.bounds).astype(np.int32),
                    lengths_to_offsets(lengths),
                ),
                "doc_ids": to_list_array(segment["doc_id"], doc_id_offsets),
            }
        )


class _Segment:
    """Posting lists as one sorted array, with the term id in the high 32 bits of each position."""

    def __init__(self, rows: pa.Table) -> None:
        is_posting = rows["term"].is_valid()
        postings = rows.filter(is_posting)
        header = rows.filter(pc.invert(is_posting))
        self.doc_ids = header["doc_ids"][0].values.to_numpy()
        self.doc_bounds = header["positions"][0].values.to_numpy()
        self.terms = postings["term"].combine_chunks()
        self.positions, offsets = get_list_buffers(
            postings["positions"].combine_chunks()
        )
        self._entries = np.append(
            get_parent_indices(offsets) << 32 | self.positions, np.iinfo(np.int64).max
        )
        # Append an empty posting list as a sentinel for terms missing from the segment.
        self.bounds = np.append(offsets, offsets[-1])

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's next position, or a value past all positions if there is none."""
        term_keys = term_ids << 32
        return (
            self._entries[np.searchsorted(self._entries, term_keys + min_positions)]
            - term_keys
        )


def _search_segment(rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    segment = _Segment(rows)
    words = phrases["words"].combine_chunks()
    term_ids = pc.index_in(words.flatten(), segment.terms).fill_null(len(segment.terms))
    term_ids = term_ids.to_numpy().astype(np.int64)
    phrase_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    matches = _iter_matches(segment, term_ids, phrase_offsets, slop)
    phrase_idx, starts, ends = np.hstack([np.empty((3, 0), int), *matches])

    phrase_ids = pc.dictionary_encode(
        phrases["phrase_id"].combine_chunks(), null_encoding="encode"
    )
    doc_idx = np.searchsorted(segment.doc_bounds, starts, "right") - 1
    doc_starts = segment.doc_bounds[doc_idx]
    hits = np.array(
        [
            doc_idx,
            phrase_ids.indices.to_numpy()[phrase_idx],
            starts - doc_starts,
            ends - doc_starts,
        ]
    )
    doc_idx, phrase_idx, starts, ends = np.unique(
        hits[:, ends <= segment.doc_bounds[doc_idx + 1]], axis=1
    )
    spans = pa.StructArray.from_arrays(
        [starts.astype("i4"), ends.astype("i4")], ["start", "end"]
    )
    run_offsets = find_run_offsets(doc_idx, phrase_idx)
    return pa.table(
        {
            "doc_id": segment.doc_ids[doc_idx[run_offsets[:-1]]],
            "phrase_id": phrase_ids.dictionary.take(phrase_idx[run_offsets[:-1]]),
            "spans": to_list_array(spans, run_offsets),
        }
    )


def _iter_matches(
    segment: _Segment, term_ids: np.ndarray, phrase_offsets: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield the phrase index, start and end of every match, in bounded batches of candidates."""
    lengths = np.diff(phrase_offsets)
    frequencies = np.diff(segment.bounds)[term_ids]
    by_frequency = np.lexsort((frequencies, get_parent_indices(phrase_offsets)))
    rarest = by_frequency[phrase_offsets[:-1]]
    for batch in slice_by_weight(
        frequencies[rarest] * (slop + 1), _MAX_CANDIDATES_PER_BATCH
    ):
        counts = frequencies[rarest[batch]]
        phrase_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
        positions = segment.positions[
            ranges(segment.bounds[term_ids[rarest[batch]]], counts)
        ]
        max_starts = positions - (rarest[phrase_idx] - phrase_offsets[phrase_idx])
        starts = np.maximum(max_starts[:, None] - np.arange(slop + 1), 0).ravel()
        phrase_idx = np.repeat(phrase_idx, slop + 1)

        # Intersect with the other posting lists, rarest first, each shifted by its word's offset.
        for rank in range(1, lengths[batch].max()):
            word_idx = by_frequency[
                phrase_offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            min_positions = starts + word_idx - phrase_offsets[phrase_idx]
            is_present = (
                segment.next_position(term_ids[word_idx], min_positions)
                <= min_positions + slop
            )
            phrase_idx = phrase_idx[is_present]
            starts = starts[is_present]
        if slop:
            yield _filter_ordered_matches(
                segment, term_ids, phrase_offsets, slop, phrase_idx, starts
            )
        else:
            yield np.array([phrase_idx, starts, starts + lengths[phrase_idx]])


def _filter_ordered_matches(
    segment: _Segment,
    term_ids: np.ndarray,
    phrase_offsets: np.ndarray,
    slop: int,
    phrase_idx: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Filter proximity candidates to those whose words also occur in phrase order."""
    ends, lengths = starts, np.diff(phrase_offsets)
    for offset in range(lengths[phrase_idx].max(initial=0)):
        has_word = offset < lengths[phrase_idx]
        positions = segment.next_position(
            term_ids[phrase_offsets[phrase_idx] + offset * has_word], ends
        )
        within_slop = ~has_word | (
            positions <= starts + offset + (slop if offset else 0)
        )
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]
        ends = np.where(has_word, positions + 1, ends)[within_slop]
    return np.array([phrase_idx, starts, ends])
