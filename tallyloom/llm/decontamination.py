"""Detect benchmark contamination in training documents by phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

from tallyloom.llm.documents import deduplicate_by_id
from tallyloom.llm.positional_index import (
    build_index,
    get_document_lengths,
    find_phrases,
    extract_terms,
)
from tallyloom.workspace import materialize, drop_scratch_tables

# Counts the words covered by sorted spans, without double-counting overlaps.
_COVERED_WORDS_SQL = """
    aggregate(
        spans, named_struct('words', 0L, 'reach', 0),
        (sum, span) -> named_struct(
            'words', sum.words + greatest(span.end - greatest(span.start, sum.reach), 0),
            'reach', greatest(sum.reach, span.end))
    ).words
"""


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Explode benchmark items into word n-grams. An item shorter than n yields a single phrase."""
    items = benchmark.select("item_id", extract_terms(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select(
        col("item_id").alias("phrase_id"), explode(ngrams).alias("words")
    )


def find_contamination(
    index: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per indexed document.

    ``spans`` holds the positions of all benchmark n-gram matches, and ``n_hit`` counts the words
    they cover. ``item_ids`` lists the matched items, sorted as strings; an n-gram shared by several
    items counts for each. A match may contain up to ``slop`` extra words.

    An item with null text or no words has no n-grams. Duplicate items count once, and an item with
    a null ID contributes to ``n_hit`` but is not listed. An empty benchmark matches nothing. Other
    columns are not read. See ``build_index`` for document edge cases.
    """
    hits = (
        find_phrases(index, build_benchmark_ngrams(benchmark, ngram_size), slop)
        .groupBy("doc_id")
        .agg(
            expr("sort_array(collect_set(phrase_id)) AS item_ids"),
            expr("sort_array(flatten(collect_set(spans))) AS spans"),
        )
    )
    return (
        get_document_lengths(index)
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce({_COVERED_WORDS_SQL}, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving the columns unchanged."""
    docs = deduplicate_by_id(docs)
    index = materialize(build_index(docs), "index")
    contaminated = find_contamination(index, benchmark, ngram_size).filter("n_hit > 0")
    contaminated = materialize(contaminated.select("doc_id"), "contaminated")
    drop_scratch_tables(index)
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )
