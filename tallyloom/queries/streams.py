"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.quality.figures import FLAG_COLUMNS
from tallyloom.queries.fragments import (
    COMPONENT_SUM,
    IS_REPORT_PREDICATE,
    file_periods_sql,
)
from tallyloom.queries.sheets import CONFORM_REPORTS_SQL
from tallyloom.schemas import CELL_KEY, GROSS_COLUMN
from tallyloom.sources.tables import read_table, read_tables, stream_table
from tallyloom.streaming.income import MonthCompleteness, QualityGate
from tallyloom.streaming.reports import (
    IncrementalLoader,
    LatestEditions,
    UploadActivity,
)
from tallyloom.workspace import create_scratch_folder


def stream_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks incrementally, processing each exactly once."""
    job = IncrementalLoader(create_scratch_folder(spark, "continuous-load"))
    lookup_tables = read_tables(spark, data_dir, "beneficiaries", "administrations")
    job.start(
        stream_table(spark, data_dir, "report_files"), *lookup_tables
    ).awaitTermination()
    return job.read(spark)


STREAM_LOAD_REPORTS_DECODED_SQL = CONFORM_REPORTS_SQL


def stream_latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest amount per state and month, handling out-of-order reports and revisions."""
    job = LatestEditions(create_scratch_folder(spark, "latest-editions"))
    beneficiaries_df = read_table(spark, data_dir, "beneficiaries")
    job.start(
        stream_table(spark, data_dir, "report_files"), beneficiaries_df
    ).awaitTermination()
    return job.read(spark)


STREAM_LATEST_EDITION_DECODED_SQL = f"""
SELECT state, disbursement_date, source_path, modified_at, count(*) AS lines,
       sum(total_gross_amount) AS gross,
       count(*) OVER (PARTITION BY state, disbursement_date) AS editions
FROM ({CONFORM_REPORTS_SQL}) JOIN report_files USING (source_path)
GROUP BY state, disbursement_date, source_path, modified_at
QUALIFY row_number() OVER (PARTITION BY state, disbursement_date
                           ORDER BY modified_at DESC, source_path DESC) = 1
"""


def stream_upload_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workbook count, total size and late arrivals per week."""
    job = UploadActivity(create_scratch_folder(spark, "upload-activity"))
    job.start(stream_table(spark, data_dir, "report_files")).awaitTermination()
    return job.read(spark)


STREAM_UPLOAD_ACTIVITY_SQL = f"""
SELECT date_trunc('week', modified_at)::DATE AS week_start, count(*) AS files,
       sum(octet_length(content))::BIGINT AS total_bytes,
       count(*) FILTER (month_number = 0) AS undated_files,
       count(*) FILTER (modified_at::DATE - disbursement_date > 60) AS late_files,
       max(modified_at::DATE - disbursement_date)::INT AS max_delay_days
FROM report_files JOIN ({file_periods_sql("report_files")}) USING (source_path)
WHERE {IS_REPORT_PREDICATE} GROUP BY week_start
"""


def stream_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track completeness and reported gross per month and zone as rows arrive."""
    job = MonthCompleteness(create_scratch_folder(spark, "month-completeness"))
    beneficiaries_df = read_table(spark, data_dir, "beneficiaries")
    job.start(
        stream_table(spark, data_dir, "monthly_income"), beneficiaries_df
    ).awaitTermination()
    return job.read(spark)


STREAM_MONTH_COMPLETENESS_SQL = """
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY zone) AS states_listed
    FROM (SELECT state, coalesce(zone, 'Unassigned') AS zone FROM beneficiaries)
)
SELECT disbursement_date, zone, count(*) AS row_count,
       sum(total_gross_amount)::DECIMAL(38, 0) AS gross, count(DISTINCT state) AS states_reported,
       states_listed, states_reported = states_listed AS complete
FROM monthly_income JOIN listed USING (state) GROUP BY disbursement_date, zone, states_listed
"""


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streaming income rows, write the valid ones and return the quarantined ones."""
    job = QualityGate(create_scratch_folder(spark, "quality-gate"))
    beneficiaries_df = read_table(spark, data_dir, "beneficiaries")
    job.start(
        stream_table(spark, data_dir, "monthly_income"), beneficiaries_df
    ).awaitTermination()
    return job.quarantine.read(spark).select(
        *CELL_KEY, "source_file", GROSS_COLUMN, *FLAG_COLUMNS
    )


STREAM_QUALITY_ALERTS_SQL = f"""
SELECT state, disbursement_date, source_file, total_gross_amount,
       abs(total_gross_amount - ({COMPONENT_SUM})) > 5 AS bad_total,
       oil_status IS NULL AS unlisted,
       NOT unlisted AND paid.lg_count <> listed.lg_count AS bad_lg_count,
       NOT unlisted AND oil_derivation <> 0 AND oil_status = 'No' AS bad_derivation
FROM monthly_income paid LEFT JOIN beneficiaries listed USING (state)
WHERE bad_total OR unlisted OR bad_lg_count OR bad_derivation
"""
