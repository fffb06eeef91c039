"""Streaming jobs over income rows.

Each job stores its tables and checkpoint in one directory, and resumes from there on restart.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.numbers import exact_sum
from tallyloom.operators.members import UNASSIGNED_ZONE
from tallyloom.quality.figures import FLAG_COLUMNS, flag_rows
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN
from tallyloom.sinks.parquet import BatchedTable
from tallyloom.spec import INCOME
from tallyloom.streaming.ledger import LedgerAggregate
from tallyloom.streaming.runner import start_stream

_CELL_SCHEMA = (
    "state string, disbursement_date date, row_count bigint, gross decimal(38,0)"
)
_COMPLETENESS_SCHEMA = (
    "disbursement_date date, zone string, row_count bigint, gross decimal(38,0), "
    "states_reported bigint, states_listed bigint, complete boolean"
)


@dataclass(frozen=True)
class MonthCompleteness:
    """Tracks how many listed states have reported, and their gross total, per month and zone."""

    folder: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._figures.read(spark)

    def start(
        self, income_df: DataFrame, members_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        zones_df = members_df.select("state", "zone").fillna({"zone": UNASSIGNED_ZONE})
        zone_sizes_df = zones_df.groupBy("zone").agg(expr("count(*) AS states_listed"))

        def compute_completeness(state_totals_df: DataFrame) -> DataFrame:
            return (
                state_totals_df.join(zones_df, "state")
                .groupBy("disbursement_date", "zone")
                .agg(
                    expr("sum(row_count) AS row_count"),
                    expr("sum(gross) AS gross"),
                    expr("count(DISTINCT state) AS states_reported"),
                )
                .join(zone_sizes_df, "zone")
                .withColumn("complete", expr("states_reported = states_listed"))
            )

        def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
            state_totals_df = batch_df.groupBy(*CELL_KEY).agg(
                expr("count(*) AS row_count"), exact_sum(GROSS_COLUMN, "gross")
            )
            self._figures.update(state_totals_df, batch_id, compute_completeness)

        return start_stream(
            income_df.select(*CELL_KEY, GROSS_COLUMN),
            aggregate_batch,
            self.folder,
            interval,
        )

    @property
    def _figures(self) -> LedgerAggregate:
        return LedgerAggregate(self.folder, _CELL_SCHEMA, _COMPLETENESS_SCHEMA)


@dataclass(frozen=True)
class QualityGate:
    """Routes each row to either the ``clean`` table or, with its quality flags, ``quarantine``."""

    folder: str

    @property
    def clean(self) -> BatchedTable:
        return BatchedTable(f"{self.folder}/clean", INCOME.table_schema)

    @property
    def quarantine(self) -> BatchedTable:
        flags_schema = ", ".join(f"{flag} boolean" for flag in FLAG_COLUMNS)
        return BatchedTable(
            f"{self.folder}/quarantine", f"{INCOME.table_schema}, {flags_schema}"
        )

    def start(
        self, income_df: DataFrame, members_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        is_flagged = " OR ".join(FLAG_COLUMNS)

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            checked_df = flag_rows(batch_df, members_df).select(
                *INCOME.table_columns, *FLAG_COLUMNS
            )
            self.clean.write_batch(
                checked_df.filter(f"NOT ({is_flagged})").drop(*FLAG_COLUMNS), batch_id
            )
            self.quarantine.write_batch(checked_df.filter(is_flagged), batch_id)

        return start_stream(income_df, route_batch, self.folder, interval)
