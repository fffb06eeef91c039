"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``.

Each applies one operator to a whole table, and summarizes large outputs as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.documents import in_fold, read_corpus_table
from tallyloom.llm.encoding import Encoder, tokenizer_path
from tallyloom.llm.hard_negatives import mine_hard_negatives
from tallyloom.llm.language_id import fit_language_filters, identify_languages
from tallyloom.llm.lexical_search import build_term_index, rank_documents
from tallyloom.llm.line_cleaning import clean_lines
from tallyloom.llm.near_duplicates import find_near_duplicates
from tallyloom.llm.packing import PackingConfig, pack_documents
from tallyloom.llm.positional_index import build_index
from tallyloom.llm.quality_classifier import fit_quality_model, score_quality
from tallyloom.llm.recipes import TOKENIZER_FILE, sample_training_mix
from tallyloom.llm.repeated_passages import remove_repeated_passages
from tallyloom.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from tallyloom.llm.token_counts import compile_tokenizer, count_tokens
from tallyloom.workspace import materialize, create_scratch_folder

CONTEXT_TOKENS = 512
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=1, max_tokens=2048)
ANCHOR_PREDICATE = "vec_id % 50 = 0"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third is ``held_out`` of training as a test set."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of the credentials in each document, starting from an empty ledger."""
    ledger = BlobLedger(create_scratch_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(_read_texts(spark, data_dir), ledger).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), compile_tokenizer(path)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is the copy to keep."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicated passages of at least 400 bytes.

    A fifty-word passage is often shorter than that, so repeats of 200 bytes are detected too.
    ``n_repeated_words`` counts the words in repeats of over fifty words, whether removed or not.
    """
    cleaned = remove_repeated_passages(
        _read_texts(spark, data_dir), min_bytes=400, short_bytes=200
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(short_spans.words, 0L, (sum, n) -> sum + if(n > 50, n, 0)) AS n_repeated_words",
        "exists(short_spans.words, n -> n > 50) AS has_repeated_passage",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` of training as a test set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, the lines removed by cleaning, and whether it is kept."""
    cleaned = clean_lines(_read_texts(spark, data_dir))
    digest = sha2("cleaned_text", 256)
    return cleaned.withColumn("cleaned_sha256", digest).drop("text", "cleaned_text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    index = materialize(build_index(_read_texts(spark, data_dir)), "index")
    return find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def training_mix(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample the documents for each training epoch to match the recipe's mixture weights."""
    tokenizer = compile_tokenizer(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return sample_training_mix(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    items = read_corpus_table(spark, data_dir, "benchmark").selectExpr(
        "item_id query_id", "text"
    )
    ranked = rank_documents(build_term_index(_read_texts(spark, data_dir)), items, k=20)
    return ranked.withColumnRenamed("query_id", "item_id")


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

RANKED_DOCUMENTS_SQL = f"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL),
    lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
    corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_words FROM lengths),
    factors AS (SELECT doc_id, 75 + 25 * n * n_docs // n_words AS m FROM lengths, corpus),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM counts, corpus GROUP BY term, n_docs),
    scores AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
        FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark)
        JOIN weights USING (term) JOIN counts USING (term) JOIN factors USING (doc_id)
        GROUP BY ALL HAVING score > 0)
    SELECT item_id, (row_number() OVER best_first)::INT AS rank, doc_id, score FROM scores
    WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id) QUALIFY rank <= 20
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    encoder = Encoder(tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir))
    return pack_documents(_read_texts(spark, data_dir), encoder, PACKING).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th embedding."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"), expr(ANCHOR_PREDICATE)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
