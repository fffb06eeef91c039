"""Data quality queries that report the sheet data dropped or modified during a load."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.quality import names, sheets
from tallyloom.queries.fragments import edit_distance_sql, label, number, trim_sql
from tallyloom.queries.sheets import (
    INCOME_WITH_REPAIRS,
    CLEAN_NUMBER_SQL,
    CONFORM_REPORTS_SQL,
    PROJECT_CANONICAL_SQL,
    RAW_NUMBERS_SQL,
    RELOAD_WITH_REPAIRS_SQL,
    RESOLVE_HEADERS_SQL,
)
from tallyloom.schemas import AMOUNT_COLUMNS
from tallyloom.sinks.parquet import save_table
from tallyloom.sources.tables import read_tables
from tallyloom.spec import INCOME
from tallyloom.workspace import create_scratch_folder


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that match no listed state, with their raw cells, and return the reasons."""
    rejected_df = sheets.rejected_rows(
        *read_tables(spark, data_dir, "sheet_rows", "beneficiaries")
    )
    return save_table(rejected_df, create_scratch_folder(spark, "quarantine")).drop(
        "cells"
    )


REJECTED_ROWS_SQL = f"""
SELECT source_path, row_index, label,
       CASE WHEN label IS NULL OR label = '' THEN 'blank_name'
            WHEN label LIKE '%TOTAL' THEN 'total'
            WHEN label = upper(header) THEN 'repeated_header'
            WHEN list_count([{", ".join(INCOME.measure_names)}]) = 0 THEN 'note'
            ELSE 'unknown_name' END AS reason,
       coalesce({number("total_gross_amount")}, 0) AS gross
FROM (SELECT *, {label("state")} AS label FROM ({PROJECT_CANONICAL_SQL})) lines
JOIN (SELECT * FROM ({RESOLVE_HEADERS_SQL}) WHERE name = 'state') USING (source_path)
ANTI JOIN beneficiaries ON lines.label = upper(beneficiaries.state)
"""


def unmatched_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's unmatched names, with rejected row counts and the closest listed state."""
    sheet_rows_df, beneficiaries_df = read_tables(
        spark, data_dir, "sheet_rows", "beneficiaries"
    )
    return sheets.unmatched_members(
        sheets.rejected_rows(sheet_rows_df, beneficiaries_df), beneficiaries_df
    )


_UNKNOWN_AND_LISTED_NAMES_SQL = (
    "SELECT label FROM unknown UNION SELECT upper(state) FROM beneficiaries"
)
UNMATCHED_MEMBERS_SQL = f"""
WITH unknown AS (
    SELECT source_path, label, count(*) AS row_count
    FROM ({REJECTED_ROWS_SQL}) WHERE reason = 'unknown_name' GROUP BY ALL
), distances AS (
    SELECT label, state, {edit_distance_sql("label", "upper(state)", _UNKNOWN_AND_LISTED_NAMES_SQL)} AS distance
    FROM (SELECT DISTINCT label FROM unknown)
    JOIN beneficiaries ON abs(length(label) - length(state)) <= 2
), nearest AS (
    SELECT DISTINCT ON (label) * FROM distances WHERE distance <= 2 ORDER BY distance, state
)
SELECT source_path, label, row_count, state AS nearest_state, distance::INT AS distance
FROM unknown LEFT JOIN nearest USING (label)
"""


def dash_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values corrupted by the dash-to-zero rule, such as negatives loaded as positives."""
    return sheets.dash_rule_impact(
        *read_tables(spark, data_dir, "sheet_rows", "beneficiaries")
    )


DASH_RULE_IMPACT_SQL = f"""
SELECT source_path, row_index, name, state, raw,
       coalesce(unsigned, 0) AS loaded_value, coalesce(signed, 0) AS signed_value
FROM ({CONFORM_REPORTS_SQL}) JOIN ({RAW_NUMBERS_SQL}) USING (source_path, row_index)
WHERE loaded_value <> signed_value
"""


def zero_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true zeros from missing and unparseable values, which also load as zero."""
    return sheets.zero_origins(
        *read_tables(spark, data_dir, "sheet_rows", "beneficiaries")
    )


ZERO_ORIGINS_SQL = f"""
SELECT year, name,
       CASE WHEN unsigned > 0 THEN 'nonzero'
            WHEN col_index IS NULL THEN 'no_column'
            WHEN raw IS NULL OR {trim_sql("raw")} = '' THEN 'blank'
            WHEN regexp_full_match({trim_sql("raw")}, '-+') THEN 'dash'
            WHEN unsigned = 0 THEN 'zero'
            ELSE 'unreadable' END AS origin,
       count(*) AS cells
FROM ({CONFORM_REPORTS_SQL}) JOIN ({RAW_NUMBERS_SQL}) USING (source_path, row_index)
LEFT JOIN ({RESOLVE_HEADERS_SQL}) USING (source_path, name)
GROUP BY ALL
"""


def check_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's grand total with the sum of its loaded rows to detect data loss."""
    return sheets.check_sheet_totals(
        *read_tables(spark, data_dir, "sheet_rows", "beneficiaries")
    )


CHECK_SHEET_TOTALS_SQL = f"""
WITH total_rows AS (
    SELECT source_path, max(row_index) AS row_index FROM ({PROJECT_CANONICAL_SQL})
    WHERE {label("state")} IN ('TOTAL', 'GRAND TOTAL') GROUP BY ALL
), sums AS (
    SELECT source_path, name, sum(amount)::DECIMAL(38, 0) AS loaded, count(*) AS lines
    FROM ({CONFORM_REPORTS_SQL}) UNPIVOT (amount FOR name IN ({", ".join(AMOUNT_COLUMNS)}))
    GROUP BY ALL
)
SELECT source_path, name, value AS stated, loaded, value - loaded AS difference,
       abs(value - loaded) <= lines AS agrees
FROM total_rows JOIN ({CLEAN_NUMBER_SQL}) USING (source_path, row_index)
JOIN sums USING (source_path, name)
"""


def repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how enabling all optional repairs would change each file's row count and gross."""
    tables = read_tables(spark, data_dir, "sheet_rows", "beneficiaries")
    return sheets.repair_preview(*tables, INCOME_WITH_REPAIRS)


REPAIR_PREVIEW_SQL = f"""
SELECT source_path, count(plain.state) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (name_repaired) AS names_repaired,
       sum(coalesce(plain.total_gross_amount, 0))::DECIMAL(38, 0) AS gross_before,
       sum(fixed.total_gross_amount)::DECIMAL(38, 0) AS gross_after
FROM ({RELOAD_WITH_REPAIRS_SQL}) fixed
LEFT JOIN ({CONFORM_REPORTS_SQL}) plain USING (source_path, row_index)
GROUP BY source_path HAVING rows_before <> rows_after OR gross_before <> gross_after
"""


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group state spellings in reports and history into connected components at edit distance 1."""
    sheet_rows_df, history_df, beneficiaries_df = read_tables(
        spark, data_dir, "sheet_rows", "annual_history", "beneficiaries"
    )
    unmatched_df = (
        sheets.rejected_rows(sheet_rows_df, beneficiaries_df)
        .filter("reason = 'unknown_name'")
        .select("label")
    )
    return names.name_variant_groups(
        unmatched_df.union(history_df.select("beneficiary")), beneficiaries_df
    )


NAME_VARIANT_GROUPS_SQL = f"""
WITH RECURSIVE spellings AS MATERIALIZED (
    SELECT * FROM (
        SELECT upper(state) AS spelling FROM beneficiaries
        UNION SELECT {label("beneficiary")} FROM annual_history
        UNION SELECT label FROM ({REJECTED_ROWS_SQL}) WHERE reason = 'unknown_name'
    ) WHERE spelling <> ''
), links AS MATERIALIZED (
    SELECT a.spelling AS here, b.spelling AS there
    FROM spellings a JOIN spellings b ON abs(length(a.spelling) - length(b.spelling)) <= 1
    WHERE {edit_distance_sql("a.spelling", "b.spelling", "SELECT spelling FROM spellings")} = 1
), reach(spelling, other) AS (
    SELECT spelling, spelling FROM spellings
    UNION
    SELECT spelling, there FROM reach JOIN links ON other = here
)
SELECT spelling, min(other) AS group_label, count(*) AS group_size, count(state) AS listed_states,
       if(count(state) = 1, min(state), NULL) AS state
FROM reach LEFT JOIN beneficiaries ON other = upper(state)
GROUP BY spelling
"""
