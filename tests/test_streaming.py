"""Test that streaming output is the same regardless of batching, arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyloom.queries import streams
from tallyloom.sources.tables import read_table, read_tables, stream_table, table_path
from tallyloom.spec import INCOME
from tallyloom.streaming.income import MonthCompleteness, QualityGate
from tallyloom.streaming.reports import LatestEditions, UploadActivity
from tests.compare import assert_matches_sql, connect, collect_sorted_rows


@pytest.fixture
def feed(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table in two out-of-order batches, failing the job in the second and restarting."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    def run(job, table_name, *lookup_names):
        table = pq.read_table(table_path(odd_dir, table_name))
        input_dir = Path(table_path(str(tmp_path), table_name))
        input_dir.mkdir()

        def process_available():
            stream_df = stream_table(spark, str(tmp_path), table_name)
            job.start(
                stream_df, *read_tables(spark, odd_dir, *lookup_names)
            ).awaitTermination()

        pq.write_table(table[len(table) // 3 :], input_dir / "first.parquet")
        process_available()
        pq.write_table(table[: len(table) // 3], input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(DataFrameWriter, "parquet", write_then_fail)
            process_available()
        process_available()
        process_available()
        return job

    return run


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_keeps_latest_edition_regardless_of_arrival_order(spark, odd_dir, folder, feed):
    job = feed(LatestEditions(folder), "report_files", "beneficiaries")
    assert collect_sorted_rows(job.read(spark)) == collect_sorted_rows(
        streams.stream_latest_edition(spark, odd_dir)
    )


def test_uploads_are_counted_exactly_once_including_late_data(
    spark, odd_dir, folder, feed
):
    job = feed(UploadActivity(folder), "report_files")
    assert_matches_sql(
        job.read(spark), connect(odd_dir), streams.STREAM_UPLOAD_ACTIVITY_SQL
    )


def test_states_are_counted_once_per_month_across_batches(spark, odd_dir, folder, feed):
    job = feed(MonthCompleteness(folder), "monthly_income", "beneficiaries")
    assert_matches_sql(
        job.read(spark), connect(odd_dir), streams.STREAM_MONTH_COMPLETENESS_SQL
    )


def test_each_row_is_routed_to_either_clean_or_quarantine(spark, odd_dir, folder, feed):
    job = feed(QualityGate(folder), "monthly_income", "beneficiaries")
    clean_df = job.clean.read(spark)
    quarantine_df = job.quarantine.read(spark)
    combined_df = clean_df.unionByName(quarantine_df, allowMissingColumns=True)
    income_df = read_table(spark, odd_dir, "monthly_income")
    assert collect_sorted_rows(
        combined_df, *INCOME.table_columns
    ) == collect_sorted_rows(income_df)
    flagged_rows = connect(odd_dir).sql(streams.STREAM_QUALITY_ALERTS_SQL).fetchall()
    assert quarantine_df.count() == len(flagged_rows)
