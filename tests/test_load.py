"""Tests for the load job, from a folder tree to a published table. All reports are synthetic."""

import pyarrow.parquet as pq
import pytest
from tallyloom.analytics.summaries import yearly_summary
from tallyloom.operators.ingest import ingest, ingest_audit, load_summary
from tallyloom.sinks.parquet import ParquetTable
from tallyloom.sources.files import FolderTree
from tallyloom.workspace import materialize
from tests.builders import (
    make_df,
    make_income_row,
    month,
    build_income_report,
    write_tree,
)
from tests.compare import collect_sorted_rows

FIGURE_COLUMNS = ("state", "disbursement_date", "total_gross_amount")
PUBLISHED_ROWS = [
    ("Abia", month(0), 10),
    ("Abia", month(13), 20),
    ("FCT", month(14), 30),
]


@pytest.fixture
def table(spark, tmp_path):
    """Return a target table pre-populated with ``PUBLISHED_ROWS``."""
    target = ParquetTable(str(tmp_path / "income"))
    target.write(
        make_df(
            spark, [make_income_row(*row) for row in PUBLISHED_ROWS], "monthly_income"
        )
    )
    return target


def make_folder_tree(tmp_path, files):
    return FolderTree(write_tree(tmp_path / "reports", files))


def test_summary_scans_rows_once_and_deduplicates_paths(spark, members):
    contents = [
        *[("2020/Feb x.xlsx", build_income_report(("Abia", 1), (None, 2)))] * 2,
        ("2020/Feb x.xlsx", b""),
        ("2020/Mar x.xlsx", build_income_report(("Abia", None), ("FCT", 3))),
        *[("2020/Jan x.xlsx", build_income_report(("Total", 4)))] * 2,
        ("2020/Dec x.xlsx", None),
        ("2020/summary.xlsx", b""),
    ]
    schema = (
        "source_path string, content binary, modified_at timestamp_ntz, base string"
    )
    files_df = make_df(spark, [(*file, None, None) for file in contents], schema)
    ingested_df = materialize(ingest(files_df, members), "lines")
    audit_df = materialize(ingest_audit(ingested_df), "audit")

    summary_df = load_summary(ingested_df, audit_df)

    plan = summary_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        sum("Relation" in node and "row_index" in node for node in plan.splitlines())
        == 1
    )
    unaudited_df = load_summary(
        ingested_df.select("source_path", "state", "disbursement_date")
    )
    assert (
        collect_sorted_rows(summary_df)
        == collect_sorted_rows(unaudited_df)
        == [(2, 3, 4, month(1), month(2), 2)]
    )
    assert collect_sorted_rows(
        load_summary(ingested_df.limit(0), audit_df.limit(0))
    ) == [(0, 0, 0, None, None, 0)]


def test_file_without_month_in_name_is_not_opened(spark, tmp_path, members):
    schema = (
        "source_path string, modified_at timestamp_ntz, content binary, base string"
    )
    missing_file_df = make_df(
        spark, [("2020/summary.xlsx", None, None, tmp_path.as_uri())], schema
    )
    assert collect_sorted_rows(
        ingest_audit(ingest(missing_file_df, members)), "status"
    ) == [("no_month",)]
