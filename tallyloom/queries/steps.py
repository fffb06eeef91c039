"""Queries that run a single load step to show its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.operators import conform, members, sheets, terms
from tallyloom.queries.fragments import label, number, president_on_date_sql, trim_sql
from tallyloom.queries.loads import LOAD_DEDUCTIONS_SQL, PUBLISHED_ROWS_SQL
from tallyloom.queries.sheets import (
    CONFORM_REPORTS_SQL,
    PROJECT_CANONICAL_SQL,
    candidate_columns_sql,
    selected_sheet_rows_sql,
)
from tallyloom.sinks.catalog import ManagedTable
from tallyloom.sources.tables import ROW_INDEX_COLUMN, read_table, read_tables
from tallyloom.spec import DEDUCTIONS, INCOME
from tallyloom.workspace import create_scratch_database


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows with at least one non-null cell."""
    return sheets.drop_empty_rows(read_table(spark, data_dir, "sheet_rows"))


DROP_EMPTY_ROWS_SQL = "SELECT * FROM sheet_rows WHERE list_count(cells) > 0"


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed headers of each Income sheet, including those of empty columns."""
    layouts_df = sheets.resolve_sheet_layouts(
        read_table(spark, data_dir, "sheet_rows"), INCOME
    )
    headers_df = layouts_df.selectExpr(
        "source_path", "posexplode(header) AS (col_index, header)"
    )
    return headers_df.filter("header IS NOT NULL")


NORMALIZE_HEADERS_SQL = f"""
SELECT source_path, col_index, {trim_sql("cell")} AS header
FROM (SELECT *, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS col_index
      FROM ({selected_sheet_rows_sql(INCOME)}) WHERE row_index = 0)
WHERE cell IS NOT NULL
"""


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Income sheet's non-empty columns, which are candidates for header matching."""
    layouts_df = sheets.resolve_sheet_layouts(
        read_table(spark, data_dir, "sheet_rows"), INCOME
    )
    return layouts_df.selectExpr("source_path", "inline(candidates)")


DROP_EMPTY_COLUMNS_SQL = (
    f"SELECT source_path, col_index, header FROM ({candidate_columns_sql(INCOME)})"
)


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = conform.extract_sheet_lines(read_table(spark, data_dir, "sheet_rows"))
    return raw_df.select("source_path", "row_index", *INCOME.names)


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw rows that match a listed state, dropping totals, notes, blanks and misspellings."""
    beneficiaries_df = read_table(spark, data_dir, "beneficiaries")
    return members.filter_members(_read_raw_lines(spark, data_dir), beneficiaries_df)


FILTER_MEMBERS_SQL = f"""
SELECT lines.* REPLACE (listed.state AS state)
FROM ({PROJECT_CANONICAL_SQL}) lines
JOIN beneficiaries listed ON upper(listed.state) = {label("lines.state")}
"""


def cast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast measures to their target types, leaving missing or unparseable values null."""
    return conform.cast_schema(_read_raw_lines(spark, data_dir), INCOME)


_CAST_MEASURES = ", ".join(
    f"try_cast({number(c.name)} AS {c.dtype}) AS {c.name}" for c in INCOME.measures
)
CAST_SCHEMA_SQL = f"SELECT source_path, row_index, state, {_CAST_MEASURES} FROM ({PROJECT_CANONICAL_SQL})"


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map manually entered names to their listed spelling, falling back to title case."""
    history_df, beneficiaries_df = read_tables(
        spark, data_dir, "annual_history", "beneficiaries"
    )
    entries_df = history_df.withColumnRenamed("beneficiary", "state")
    canonical_df = members.canonical_names(
        entries_df, members.spellings(beneficiaries_df)
    )
    return canonical_df.select("entry_id", "label", "state", "listed")


CANONICAL_NAMES_SQL = f"""
SELECT entry_id, label,
       coalesce(state, array_to_string(
           [upper(word[1]) || word[2:] FOR word IN string_split(lower(label), ' ')], ' ')) AS state,
       oil_status IS NOT NULL AS listed
FROM (SELECT entry_id, {label("beneficiary")} AS label FROM annual_history)
LEFT JOIN beneficiaries ON label = upper(beneficiaries.state)
"""


def assign_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published month's stored president and the one derived from terms of office."""
    income_df, administrations_df = read_tables(
        spark, data_dir, "monthly_income", "administrations"
    )
    months_df = income_df.groupBy(
        "disbursement_date", expr("president AS stored_president")
    ).agg(expr("count(*) AS row_count"))
    return terms.assign_period(
        months_df, administrations_df, terms.get_year_range(income_df)
    )


ASSIGN_PERIOD_SQL = f"""
SELECT *, {president_on_date_sql("disbursement_date")} AS president
FROM (SELECT disbursement_date, president AS stored_president, count(*) AS row_count
      FROM monthly_income GROUP BY ALL)
"""


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union income and deduction rows into one ledger, filling missing measures with 0."""
    tables = read_tables(
        spark, data_dir, "sheet_rows", "beneficiaries", "administrations"
    )
    ledger_df = conform.union_reports(
        *conform.conform_sheets(*tables, INCOME, DEDUCTIONS)
    )
    return conform.fill_measures(conform.fill_measures(ledger_df, INCOME), DEDUCTIONS)


_ZERO_FILLED_MEASURES = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in INCOME.measure_names + DEDUCTIONS.measure_names
)
UNION_REPORTS_SQL = f"""
SELECT * REPLACE ({_ZERO_FILLED_MEASURES})
FROM (({CONFORM_REPORTS_SQL}) UNION ALL BY NAME ({LOAD_DEDUCTIONS_SQL}))
"""


def sort_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the published rows by month, then state, matching the load's write order."""
    return conform.sort_fact(
        read_table(spark, data_dir, "monthly_income"), ROW_INDEX_COLUMN
    )


SORT_FACT_SQL = f"{PUBLISHED_ROWS_SQL} ORDER BY disbursement_date, state"


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the income table as a managed table, and read it back by name."""
    table = ManagedTable(f"{create_scratch_database(spark)}.monthly_income")
    table.write(read_table(spark, data_dir, "monthly_income"))
    return table.read(spark)


WRITE_TABLE_SQL = PUBLISHED_ROWS_SQL
