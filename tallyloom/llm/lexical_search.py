"""Batch top-k BM25 retrieval that avoids scoring most documents.

The inverted index is split into *segments* of a few megabytes of text, and each row holds one
term's posting list for one segment. As a result, building it needs no shuffle, frequent terms are
spread over many short lists, and new documents are indexed by appending rows. The row for the empty
term is a header that lists the segment's documents and their lengths.

A search hash-partitions the segments into *shards* and the queries into *blocks*. Each task
converts a shard's term frequencies into impact-ordered lists and runs the Best Position Algorithm
on them for every query in a block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, ln, size

from tallyloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_list_buffers,
    get_parent_indices,
    find_run_offsets,
)
from tallyloom.llm.batches import sanitized_text, split_batches
from tallyloom.llm.best_positions import ImpactOrderedIndex
from tallyloom.llm.documents import select_document_texts, deduplicate_by_id
from tallyloom.llm.positional_index import extract_terms
from tallyloom.llm.words import ALPHANUMERIC, tokenize
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize

TERM_INDEX_SCHEMA = (
    "segment long, term string, docs array<int>, counts array<int>, doc_ids array<long>"
)


@dataclass(frozen=True)
class Bm25Config:
    """BM25 in integer arithmetic, so summation order cannot affect scores or tie-breaking."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return floor(1000 * ln((2.0 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, n_words: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, which is 100 at average length."""
        relative_lengths = lengths.astype(object) * (self.b_percent * n_docs) // n_words
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturated(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency as a fraction of the term's weight, in millionths."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def build_term_index(docs: DataFrame, segment_bytes: int = 4 << 20) -> DataFrame:
    """Build an inverted index of term frequencies. Persist it to reuse it across searches.

    Terms are sequences of digits, a-z and non-ASCII characters; A-Z are lowercased. Null texts have
    no terms, and texts are never truncated. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are not read. Empty input returns no rows.
    """
    texts = select_document_texts(docs).select("doc_id", sanitized_text())
    return texts.mapInArrow(partial(_count_terms, segment_bytes), TERM_INDEX_SCHEMA)


def rank_documents(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: Bm25Config = Bm25Config(),
    shard_segments: int = 8,
    block_terms: int = 200_000,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have a ``query_id`` and a ``text`` of any length; repeated terms count once per
    occurrence. Ranks start at 1, and ties are broken by ascending ``doc_id``. Only positive scores
    are ranked, so a null text, or one that shares no term with the corpus, produces no rows.
    Documents without terms do not count towards the corpus size. Queries with a null id are
    dropped, and for duplicate ids the text that sorts last is used. Other columns are not read. If
    either input is empty, so is the result.

    A few pilot shards are searched first. A query's k-th result there becomes the threshold that
    the remaining shards must beat, so they terminate earlier and return very few rows. Each task
    holds about ``shard_segments`` segments and ``block_terms`` query terms; neither setting affects
    the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks = _assign_query_blocks(queries, block_terms)
    query_terms = query_blocks.selectExpr(
        "block", "explode(array_append(terms, '')) AS term"
    ).distinct()
    query_terms = materialize(query_terms, "terms")
    postings = materialize(
        skew_join(index, query_terms, ["term"], "left_semi"), "postings"
    )
    n_segments, n_docs, n_words = (
        postings.filter("term = ''")
        .selectExpr(
            "count(*)", "sum(size(docs))", "sum(aggregate(counts, 0L, (a, b) -> a + b))"
        )
        .first()
    )
    n_shards = n_segments // shard_segments + 1
    weights = postings.groupBy("term").agg(
        config.weight(F.sum(size("docs")), n_docs or 0).alias("weight")
    )
    weighted_postings = skew_join(
        postings, materialize(query_terms.join(weights, "term"), "weights"), ["term"]
    )
    weighted_postings = weighted_postings.withColumn(
        "shard", expr(f"int(pmod(xxhash64(segment), {n_shards}))")
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(_Shard(shard, config, n_docs, n_words), block, k)

    def search_shard_range(
        query_df: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        replicated = query_df.withColumn(
            "shard", expr(f"explode(sequence({first_shard}, {last_shard}))")
        )
        return (
            weighted_postings.filter(col("shard").between(first_shard, last_shard))
            .groupBy("block", "shard")
            .cogroup(replicated.groupBy("block", "shard"))
            .applyInArrow(search, query_df.select("query_id", "doc_id", "score").schema)
        )

    n_pilots = isqrt(n_shards)
    pilot_queries = query_blocks.selectExpr(
        "*", "bigint(NULL) AS doc_id", "bigint(NULL) AS score"
    )
    pilot_hits = _keep_top_k(search_shard_range(pilot_queries, 0, n_pilots - 1), k)
    if n_pilots == n_shards:
        return pilot_hits
    pilot_hits = materialize(pilot_hits, "hits")
    with_thresholds = query_blocks.join(
        pilot_hits.filter(col("rank") == k), "query_id", "left"
    )
    return _keep_top_k(
        pilot_hits.drop("rank").union(
            search_shard_range(with_thresholds, n_pilots, n_shards - 1)
        ),
        k,
    )


def _assign_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    query_df = deduplicate_by_id(queries.select("query_id", "text"), "query_id")
    query_df = query_df.select("query_id", extract_terms(col("text")).alias("terms"))
    n_blocks = (query_df.agg(F.sum(size("terms"))).first()[0] or 0) // block_terms + 1
    return query_df.withColumn("block", expr(f"pmod(xxhash64(query_id), {n_blocks})"))


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank"
    )
    return hits.selectExpr("query_id", rank, "doc_id", "score").filter(col("rank") <= k)


def _count_terms(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in split_batches(batches, segment_bytes):
        words = tokenize(segment["text"], ALPHANUMERIC)
        lengths = np.diff(words.bounds)
        if not len(nonempty_docs := np.flatnonzero(lengths)):
            continue
        lengths = lengths[nonempty_docs]
        term_doc_keys = np.sort(
            words.numbers.astype(np.int64) << 32
            | get_parent_indices(lengths_to_offsets(lengths))
        )
        run_offsets = find_run_offsets(term_doc_keys)
        postings = term_doc_keys[run_offsets[:-1]]
        offsets = lengths_to_offsets(
            np.append(np.bincount(postings >> 32), len(nonempty_docs))
        )
        doc_id_offsets = np.append(np.zeros(len(offsets) - 1), len(nonempty_docs))
        yield pa.record_batch(
            {
                "segment": pa.repeat(segment["doc_id"][0], len(offsets) - 1),
                "term": pa.concat_arrays([words.terms, pa.array([""])]),
                "docs": to_list_array(
                    np.append(postings, range(len(nonempty_docs))).astype(np.int32),
                    offsets,
                ),
                "counts": to_list_array(
                    np.append(np.diff(run_offsets), lengths).astype(np.int32), offsets
                ),
                "doc_ids": to_list_array(
                    segment["doc_id"].take(nonempty_docs), doc_id_offsets
                ),
            }
        )


class _Shard:
    """Impact-ordered posting lists for a group of segments, with documents numbered in id order."""

    def __init__(
        self, rows: pa.Table, config: Bm25Config, n_docs: int, n_words: int
    ) -> None:
        is_header = pc.equal(rows["term"], "")
        headers = rows.filter(is_header).sort_by("segment")
        rows = rows.filter(pc.invert(is_header))
        doc_ids, segment_offsets = get_list_buffers(headers["doc_ids"].combine_chunks())
        lengths, _ = get_list_buffers(headers["counts"].combine_chunks())
        self.doc_ids, doc_ordinals = np.unique(doc_ids, return_inverse=True)

        docs, offsets = get_list_buffers(rows["docs"].combine_chunks())
        term_freqs = get_list_buffers(rows["counts"].combine_chunks())[0]
        row_indices = get_parent_indices(offsets)
        segment_indices = np.searchsorted(
            headers["segment"].to_numpy(), rows["segment"].to_numpy()
        )
        docs = docs + segment_offsets[segment_indices][row_indices]
        length_factors = config.length_factors(lengths, n_docs or 0, n_words)
        impacts = config.saturated(term_freqs.astype(np.int64), length_factors[docs])
        impacts *= rows["weight"].to_numpy()[row_indices]
        terms = pc.dictionary_encode(rows["term"].combine_chunks())
        self.terms = terms.dictionary
        self.lists = ImpactOrderedIndex(
            terms.indices.to_numpy()[row_indices], doc_ordinals[docs], impacts
        )


def _search_shard(shard: _Shard, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` documents that beat its ``score`` and ``doc_id`` threshold."""
    query_terms = queries["terms"].combine_chunks()
    term_ids = pc.index_in(query_terms.flatten(), shard.terms).fill_null(-1).to_numpy()
    spans = pairwise(
        lengths_to_offsets(query_terms.value_lengths().to_numpy()).tolist()
    )
    thresholds = zip(queries["score"].to_pylist(), queries["doc_id"].to_pylist())

    results = [np.empty((3, 0), np.int64)]
    for query_idx, ((start, end), (min_score, kth_doc_id)) in enumerate(
        zip(spans, thresholds)
    ):
        query = term_ids[start:end]
        docs, scores, _ = shard.lists.top(query[query >= 0], k, min_score or 1)
        hits = np.array([np.full(len(docs), query_idx), shard.doc_ids[docs], scores])
        results.append(
            hits[:, (scores > min_score) | (hits[1] < kth_doc_id)]
            if min_score
            else hits
        )
    query_indices, doc_ids, scores = np.ascontiguousarray(np.hstack(results))
    query_ids = queries["query_id"].take(query_indices)
    return pa.table({"query_id": query_ids, "doc_id": doc_ids, "score": scores})
