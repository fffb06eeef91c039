"""Tests for the corpus pipeline and report schemas. The secret token in the test data is fake."""

import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.documents import CORPUS_SCHEMAS, read_corpus_table
from tallyloom.sources.tables import table_path
from tallyloom.workspace import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_near_duplicate,
    generate_text,
    table,
    make_dirty_documents,
)

EXPECTED_COLUMNS = {
    queries.quality_scores: "held_out boolean, score double, predicted int",
    queries.secret_findings: (
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.near_duplicates: "n_shingles bigint, component_id bigint, kept boolean",
    queries.repeated_passages: (
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.document_languages: "held_out boolean, lang_pred string, score double",
    queries.line_quality: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.benchmark_overlap: (
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.training_mix: "domain string, lang string, source string, epoch int, n_tokens bigint",
}


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        df = add_conflicting_columns(table(spark, tables.get(name, []), schema))
        df.write.parquet(table_path(str(corpus_dir), name))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_corpus_returns_empty_report_with_expected_schema(
    spark, empty_corpus, query
):
    report_df = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, report_df.dtypes)).startswith(
        f"doc_id bigint, {EXPECTED_COLUMNS[query]}"
    )
    assert report_df.collect() == []


@pytest.mark.parametrize("query", [queries.quality_scores, queries.document_languages])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    def run_report(output_dir, flipped_ids):
        labels_by_id = {n: (n + (n in flipped_ids)) % 2 for n in range(60)}
        texts = {
            n: generate_text(n, 20, "xu! qo#" if n % 2 else "ba de ki")
            for n in labels_by_id
        }
        documents = [
            (n, texts[n], "ab"[label], "src1", None)
            for n, label in labels_by_id.items()
        ]
        labels = [(n, label, None) for n, label in labels_by_id.items()]
        corpus_dir = write_corpus(spark, output_dir, documents=documents, labels=labels)
        return collect_sorted_rows(query(spark, corpus_dir))

    baseline = run_report(tmp_path / "truthful", ())
    held_out_ids = {row[0] for row in baseline if row[1]}
    assert held_out_ids and run_report(tmp_path / "flipped", held_out_ids) == baseline


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path, library
):
    clean_texts = {n: generate_text(n, 40 + 3 * n) for n in range(1, 21)} | {
        21: EDGE_CASE_TEXTS[-1],
        22: "",
        23: None,
    }
    spam_texts = {
        n: generate_text(n, 3 * n - 50).replace(" ", "### ") for n in range(30, 40)
    }
    benchmark_text = generate_text(99, 15)
    injected_texts = {
        50: clean_texts[20],
        51: make_near_duplicate(clean_texts[19], 0, 1),
        52: f"{generate_text(52, 50)} {benchmark_text}",
        53: f"{generate_text(53, 50)} token = madeup123 end.",
    }
    documents = [
        (
            doc_id,
            text,
            "en" if doc_id % 5 else None,
            "src1" if doc_id % 4 else None,
            len(text or ""),
        )
        for doc_id, text in (clean_texts | spam_texts | injected_texts).items()
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            *documents,
            documents[0],
            (None, generate_text(60, 60), "en", "src1", None),
        ],
        labels=[
            (doc_id, int(doc_id in clean_texts), None)
            for doc_id in clean_texts | spam_texts
            if doc_id != 35
        ],
        benchmark=[(1, benchmark_text), (None, None)],
    )

    stage_dfs = [read_corpus_table(spark, corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ]
    assert ids[1] == [None, 1, *clean_texts, 50, 51, 52, 53]
    assert ids[2] == [*clean_texts, 52, 53]
    assert ids[3] == [*clean_texts, 53]
    expected_texts = clean_texts | {53: f"{generate_text(53, 50)} [REDACTED] end."}
    assert collect_sorted_rows(stage_dfs[4], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text or "")) for doc_id, text in expected_texts.items()
    ]
    mixed_rows = stage_dfs[5].collect()
    ids = {
        doc_id: library.encode(text or "").ids
        for doc_id, text in expected_texts.items()
    }
    assert all(
        row.text == library.decode(ids[row.doc_id][: row.n_taken]) for row in mixed_rows
    )
    assert sum(row.n_taken for row in mixed_rows) == sum(map(len, ids.values()))


def test_redact_and_mix_stages_handle_dirty_input(spark, empty_corpus, library):
    docs_df = make_dirty_documents(spark, {1: "token=madeup123 b", 2: ""}).selectExpr(
        "*",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
        "0 domain",
    )

    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, empty_corpus)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        *[(None, None)] * 2,
        *[("", None)] * 3,
        *[("[REDACTED] b", 12)] * 3,
    ]

    mixed_df = corpus_pipeline.mix(spark, docs_df, empty_corpus)
    n_tokens = len(library.encode("token=madeup123 b"))
    assert collect_sorted_rows(mixed_df, "doc_id", "domain", "epoch", "n_taken") == [
        (1, "web", 0, n_tokens)
    ]
