"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the full output of the previous one, and its result is materialized as Parquet
before the next starts. All stages but the last preserve the input schema, including extra columns.

Texts of any length are read in full, null text is treated as empty, and a null language or source
forms its own group. The quality filter and redaction process each row independently. The other
stages drop rows with a null ``doc_id`` and deduplicate by id. Every stage accepts empty input.

All stages share the same executors, so the first one lowers the Arrow batch size for the rest of
the session.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.batches import limit_arrow_batch_size
from tallyloom.llm.decontamination import drop_contaminated
from tallyloom.llm.documents import deduplicate_by_id, read_corpus_table
from tallyloom.llm.encoding import Encoder, tokenizer_path
from tallyloom.llm.mixing import truncate_to_taken_tokens
from tallyloom.llm.near_duplicates import drop_near_duplicates
from tallyloom.llm.quality_classifier import fit_quality_model, keep_quality_documents
from tallyloom.llm.recipes import TOKENIZER_FILE, sample_training_mix
from tallyloom.llm.secret_scan import BlobLedger, redact_documents
from tallyloom.llm.token_counts import compile_tokenizer
from tallyloom.workspace import materialize, drop_scratch_tables, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no training labels."""
    limit_arrow_batch_size(spark)
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return keep_quality_documents(docs, fit_quality_model(training_docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the modified documents."""
    return redact_documents(docs, BlobLedger(create_scratch_folder(spark, "ledger")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document occurrence, truncated to fit the token budgets.

    Adds ``domain``, ``epoch``, ``n_tokens``, ``n_taken`` and ``position``, replacing any existing
    columns with those names. Documents with no tokens are never sampled. The tokenizer is loaded
    from the ``TOKENIZER_DIR`` directory.
    """
    docs = deduplicate_by_id(docs)
    tokenizer_file = tokenizer_path(TOKENIZER_FILE)
    samples = sample_training_mix(docs, compile_tokenizer(tokenizer_file)).drop(
        "lang", "source"
    )
    return truncate_to_taken_tokens(
        docs.drop(*samples.columns[1:]).join(samples, "doc_id"), Encoder(tokenizer_file)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table of a corpus directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(previous_docs)
    return docs
