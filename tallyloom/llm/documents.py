"""Corpus table schemas and helpers for reading and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    isnotnull,
    row_number,
    struct,
    to_json,
)

from tallyloom.sources.tables import table_path
from tallyloom.workspace import materialize

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per id.

    Among duplicates, the row whose text sorts last is kept, with the other columns as tiebreakers.
    If ids are already unique, this costs one scan of the key column; the table is rewritten only
    when it has duplicates.
    """
    non_null_df = docs.filter(isnotnull(key))
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    sort_cols = [desc("row.text")] if "text" in docs.columns else []
    dedup_window = Window.partitionBy(f"row.{key}").orderBy(*sort_cols, to_json("row"))
    ranked_df = non_null_df.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(dedup_window)
    )
    return materialize(ranked_df.filter("place = 1").select("row.*"), "documents")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ``doc_id``."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
