"""Monthly aggregates that accept arbitrarily late corrections."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sinks.parquet import BatchedTable, ParquetTable


@dataclass(frozen=True)
class LedgerAggregate:
    """An aggregate table computed by ``combine`` from a ledger of partial aggregates.

    Reports can arrive years late, so no watermark could evict the state, which grows with the data.
    It is therefore stored in tables instead of the executors' state stores. Each micro-batch writes
    its partial aggregates under its batch ID, and only the affected months are recomputed. Both
    writes overwrite any previous attempt, so replaying a batch is idempotent.
    """

    folder: str
    ledger_schema: str
    figures_schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._figures.read(spark)

    def update(
        self,
        partial_agg_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        spark = partial_agg_df.sparkSession
        ledger = BatchedTable(f"{self.folder}/ledger", self.ledger_schema)
        # Sort by date so that later scans can skip the row groups of other months.
        ledger.write_batch(
            partial_agg_df.sortWithinPartitions("disbursement_date"), batch_id
        )
        ledger_df = ledger.read_through(spark, batch_id)
        affected_months = (
            ledger_df.filter(f"batch = {batch_id}")
            .select("disbursement_date")
            .distinct()
            .collect()
        )
        if affected_months:
            date_literals = ", ".join(
                f"DATE'{month.disbursement_date}'" for month in affected_months
            )
            affected_df = ledger_df.filter(f"disbursement_date IN ({date_literals})")
            self._figures.replace_partitions(combine(affected_df))

    @property
    def _figures(self) -> ParquetTable:
        return ParquetTable(
            f"{self.folder}/figures", self.figures_schema, ("disbursement_date",)
        )
