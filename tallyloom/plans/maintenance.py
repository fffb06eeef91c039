"""Idempotent updates to a published table that rewrite only the affected month partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallyloom.operators.bloom import split_by_bloom_filter
from tallyloom.operators.cells import editions, sum_gross_per_cell, latest_editions
from tallyloom.operators.conform import extract_valid_lines, union_reports
from tallyloom.operators.skew import skew_join
from tallyloom.operators.terms import assign_period
from tallyloom.schemas import CELL_KEY
from tallyloom.sinks.parquet import ParquetTable
from tallyloom.spec import INCOME, ReportSpec
from tallyloom.workspace import materialize, scratch_scope


@scratch_scope()
def upsert_reports(
    table: ParquetTable,
    sheet_rows: DataFrame,
    members: DataFrame,
    terms: DataFrame,
    spec: ReportSpec = INCOME,
) -> None:
    """Upsert new and reissued reports, keeping the latest version of each state-month.

    The latest file's lines for a state-month replace all existing rows with that key. If a revision
    omits a state, that state's rows are left unchanged.
    """
    spark = sheet_rows.sparkSession
    lines = materialize(extract_valid_lines(sheet_rows, members, spec), "incoming")
    latest_versions = latest_editions(editions(lines, spec.total))
    upsert_keys = materialize(
        latest_versions.select(*CELL_KEY, "source_path"), "winners"
    )
    latest_lines = skew_join(lines, upsert_keys, upsert_keys.columns, "left_semi")
    incoming = assign_period(latest_lines, terms, spec.years).select(
        *spec.table_columns
    )

    table.recover(spark)
    # Rows ruled out by the Bloom filter are copied without a shuffle; only the rest are joined.
    existing = table.read_partitions_of(lines)
    key_expr = f"struct({', '.join(CELL_KEY)})"
    candidates, unaffected = split_by_bloom_filter(
        existing, upsert_keys, key_expr, upsert_keys.count()
    )
    false_positives = skew_join(candidates, upsert_keys, CELL_KEY, "left_anti")
    table.rewrite(
        union_reports(
            unaffected, table.clustered(union_reports(false_positives, incoming))
        )
    )


def restatement_diff(lines: DataFrame, income: DataFrame) -> DataFrame:
    """Preview an upsert of valid lines, giving each state-month's change type and gross delta."""
    incoming = latest_editions(editions(lines)).withColumnRenamed(
        "gross", "incoming_gross"
    )
    published = sum_gross_per_cell(income).withColumnRenamed("gross", "published_gross")
    return incoming.join(published, [*CELL_KEY], "left").selectExpr(
        *CELL_KEY,
        "source_path",
        "incoming_gross",
        "published_gross",
        "incoming_gross - published_gross AS difference",
        """CASE WHEN published_gross IS NULL THEN 'new'
                WHEN published_gross = incoming_gross THEN 'same'
                ELSE 'restated' END AS change""",
    )


def deduplicate_table(spark: SparkSession, table: ParquetTable) -> None:
    """Remove exact duplicate rows, such as those left by appending the same data twice."""
    table.recover(spark)
    rows = table.read(spark)
    # Row hashes are enough to find affected partitions: a collision only causes an extra rewrite.
    hash_counts = rows.groupBy(*table.partition_by, xxhash64(*rows.columns)).count()
    table.rewrite(
        table.clustered(
            table.read_partitions_of(hash_counts.filter("count > 1")).distinct()
        )
    )
