"""Streaming jobs over incoming files with columns ``source_path``, ``modified_at`` and ``content``.

Each job stores its tables and checkpoint in one folder, and resumes from that checkpoint on restart.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.cells import editions, latest_editions
from tallyloom.operators.ingest import (
    AUDIT_SCHEMA,
    ingest,
    ingest_audit,
    select_loaded_rows,
)
from tallyloom.operators.manifest import attach_period, discover_files
from tallyloom.sinks.parquet import BatchedTable, ParquetTable
from tallyloom.sources.files import archive_to_files
from tallyloom.spec import INCOME, ReportSpec
from tallyloom.streaming.ledger import LedgerAggregate
from tallyloom.streaming.runner import start_stream
from tallyloom.workspace import cached

_EDITION_SCHEMA = (
    "state string, disbursement_date date, source_path string, modified_at timestamp_ntz, "
    "lines bigint, gross decimal(38,0), editions bigint"
)
_ACTIVITY_SCHEMA = (
    "week_start date, files bigint, total_bytes bigint, undated_files bigint, late_files bigint, "
    "max_delay_days int"
)


@dataclass(frozen=True)
class IncrementalLoader:
    """Loads each incoming workbook exactly once and records the outcome in an audit table."""

    folder: str
    spec: ReportSpec = INCOME

    @property
    def rows(self) -> BatchedTable:
        return BatchedTable(f"{self.folder}/rows", self.spec.traced_schema)

    @property
    def audit(self) -> BatchedTable:
        return BatchedTable(f"{self.folder}/audit", AUDIT_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark).drop("batch")

    def start(
        self,
        files: DataFrame,
        members: DataFrame,
        terms: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                ingest(archive_to_files(batch_df), members, self.spec)
            ) as lines_df:
                self.rows.write_batch(
                    select_loaded_rows(lines_df, terms, self.spec), batch_id
                )
                self.audit.write_batch(ingest_audit(lines_df), batch_id)

        return start_stream(files, load_batch, self.folder, interval)


@dataclass(frozen=True)
class LatestEditions:
    """Tracks the total from the latest upload per state and month, regardless of arrival order."""

    folder: str
    spec: ReportSpec = INCOME

    def read(self, spark: SparkSession) -> DataFrame:
        return self._figures.read(spark)

    def start(
        self, files: DataFrame, members: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            lines_df = ingest(archive_to_files(batch_df), members, self.spec).filter(
                "state IS NOT NULL"
            )
            latest_df = latest_editions(editions(lines_df, self.spec.total))
            self._figures.update(latest_df, batch_id, latest_editions)

        return start_stream(files, merge_batch, self.folder, interval)

    @property
    def _figures(self) -> LedgerAggregate:
        return LedgerAggregate(self.folder, _EDITION_SCHEMA, _EDITION_SCHEMA)


@dataclass(frozen=True)
class UploadActivity:
    """Counts total and late uploads per week, measuring delay from the start of the report month.

    The state is one row per calendar week, so it needs no watermark and no upload is ever dropped.
    """

    folder: str
    spec: ReportSpec = INCOME
    late_after_days: int = 60

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        workbooks_df = attach_period(
            discover_files(files, self.spec.years), self.spec.strip_extension
        )
        weekly_df = (
            workbooks_df.selectExpr(
                "trunc(date(modified_at), 'week') AS week_start",
                "length(content) AS size_bytes",
                "datediff(date(modified_at), disbursement_date) AS delay",
            )
            .groupBy("week_start")
            .agg(
                expr("count(*) AS files"),
                expr("sum(size_bytes) AS total_bytes"),
                expr("count_if(delay IS NULL) AS undated_files"),
                expr(f"count_if(delay > {self.late_after_days:d}) AS late_files"),
                expr("max(delay) AS max_delay_days"),
            )
        )

        def write_snapshot(snapshot_df: DataFrame, _batch_id: int) -> None:
            self._table.write(snapshot_df)

        return start_stream(
            weekly_df, write_snapshot, self.folder, interval, "complete"
        )

    @property
    def _table(self) -> ParquetTable:
        return ParquetTable(f"{self.folder}/weeks", _ACTIVITY_SCHEMA, partition_by=())
