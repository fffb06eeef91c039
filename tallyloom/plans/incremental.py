"""Incremental monthly load of the workbooks that have not been processed yet."""

import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ingest import (
    AUDIT_SCHEMA,
    ingest,
    ingest_audit,
    select_loaded_rows,
    compute_run_totals,
)
from tallyloom.plans.precheck import check_source
from tallyloom.sinks.parquet import BatchedTable
from tallyloom.sources.files import ReportSource, exclude_processed_files
from tallyloom.spec import INCOME, ReportSpec
from tallyloom.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class RefreshResult:
    """Batch number, file counts and row count of a committed refresh."""

    number: int
    files_processed: int
    files_failed: int
    total_rows: int


@dataclass(frozen=True)
class IncrementalLoad:
    """A table of loaded ``rows`` and a ``ledger`` of processed files with their load status.

    A refresh writes its rows first and its ledger entries last, under the same batch number, and is
    committed only when the ledger write completes. An interrupted refresh is therefore invisible to
    ``read``; the next one reuses its batch number and overwrites any partial output. Concurrent
    refreshes are not supported.
    """

    rows: BatchedTable
    ledger: BatchedTable
    spec: ReportSpec = INCOME

    @classmethod
    def at(cls, path: str, spec: ReportSpec = INCOME) -> "IncrementalLoad":
        """Create an incremental load that stores both tables under ``path``."""
        rows_table = BatchedTable(f"{path}/rows", spec.traced_schema, "refresh")
        return cls(
            rows_table, BatchedTable(f"{path}/ledger", AUDIT_SCHEMA, "refresh"), spec
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows, with their batch number in the ``refresh`` column."""
        return self.rows.read_through(spark, self.ledger.last_batch(spark))

    @scratch_scope()
    def refresh(
        self, source: ReportSource, members: DataFrame, terms: DataFrame
    ) -> RefreshResult | None:
        """Append rows from new files, or return ``None`` without writing if there are none.

        Files are identified by path only, so late-arriving files and copies under another path are
        loaded, while failed files are not retried. The first refresh always commits, since it
        creates the tables.
        """
        spark = members.sparkSession
        files = check_source(spark, source, self.spec.years).files
        last_batch = self.ledger.last_batch(spark)
        new_files = exclude_processed_files(
            files, self.ledger.read_through(spark, last_batch)
        )
        lines = materialize(
            ingest(new_files, members, self.spec, source.connect), "lines"
        )
        audit = ingest_audit(lines)
        result = RefreshResult(
            (last_batch or 0) + 1, **compute_run_totals(audit).first().asDict()
        )
        if last_batch and not result.files_processed + result.files_failed:
            return None
        self.rows.write_batch(
            select_loaded_rows(lines, terms, self.spec), result.number
        )
        self.ledger.write_batch(audit, result.number)
        return result

    def watch(
        self,
        source: ReportSource,
        members: DataFrame,
        terms: DataFrame,
        interval_seconds: float | None,
    ) -> Iterator[RefreshResult | None]:
        """Refresh once, then poll indefinitely if ``interval_seconds`` is set."""
        yield self.refresh(source, members, terms)
        while interval_seconds is not None:
            time.sleep(interval_seconds)
            yield self.refresh(source, members, terms)
