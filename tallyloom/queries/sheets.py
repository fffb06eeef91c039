"""Queries that trace sheet rows through each stage of a load."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.text import MISSING_VALUE_MARKERS
from tallyloom.operators import conform, sheets
from tallyloom.quality import sheets as sheet_checks
from tallyloom.queries.fragments import (
    IS_REPORT_PREDICATE,
    edit_distance_sql,
    file_periods_sql,
    label,
    number,
    president_on_date_sql,
    trim_sql,
)
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.spec import INCOME, ReportSpec

INCOME_WITH_REPAIRS = replace(
    INCOME, strip_extension=True, keep_signs=True, repair_names=True
)


def select_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's Income sheet, if it has one, and the available sheet names."""
    return sheets.select_sheet(read_table(spark, data_dir, "sheet_rows"), INCOME)


def selected_sheet_rows_sql(spec: ReportSpec) -> str:
    return f"""
    SELECT * FROM sheet_rows WHERE lower({trim_sql("sheet_name")}) = '{spec.sheet.lower()}'
    QUALIFY sheet_index = min(sheet_index) OVER (PARTITION BY source_path)"""


SELECT_SHEET_SQL = f"""
WITH chosen AS (
    SELECT source_path, sheet_index, sheet_name, count(*) AS row_count
    FROM ({selected_sheet_rows_sql(INCOME)}) GROUP BY ALL
), offered AS (
    SELECT source_path, list(sheet_name ORDER BY sheet_index) AS sheet_names
    FROM (SELECT DISTINCT source_path, sheet_index, sheet_name FROM sheet_rows) GROUP BY ALL
)
SELECT source_path, sheet_index, sheet_name, coalesce(row_count, 0) AS row_count, sheet_names
FROM offered LEFT JOIN chosen USING (source_path)
"""


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's source columns to canonical columns and report the header match type."""
    return sheet_checks.build_header_mapping(read_table(spark, data_dir, "sheet_rows"))


def candidate_columns_sql(spec: ReportSpec) -> str:
    return f"""
    SELECT source_path, modified_at, col_index,
           {trim_sql("max(cell) FILTER (row_index = 0)")} AS header,
           bool_or(row_index > 0 AND cell NOT IN {tuple(sorted(MISSING_VALUE_MARKERS))}) AS has_data
    FROM (SELECT *, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS col_index
          FROM ({selected_sheet_rows_sql(spec)}))
    GROUP BY source_path, modified_at, col_index
    HAVING header IS NOT NULL AND count(cell) FILTER (row_index > 0) > 0"""


def _mapping_sql(spec: ReportSpec) -> str:
    target_values = ", ".join(
        f"({i}, '{c.header}', '{c.name}')" for i, c in enumerate(spec.columns)
    )
    return f"""
    WITH targets(turn, wanted, name) AS (VALUES {target_values}),
    candidates AS (SELECT * FROM ({candidate_columns_sql(spec)}) WHERE has_data),
    picks AS (
        SELECT source_path, col_index, turn, name, if(header = wanted, 'exact', 'fuzzy') AS kind
        FROM candidates JOIN targets
          ON contains(lower(header), lower(wanted)) OR contains(lower(wanted), lower(header))
        QUALIFY row_number() OVER (PARTITION BY source_path, turn ORDER BY kind, col_index) = 1
    ), named AS (
        SELECT source_path, coalesce(arg_max(name, turn), header) AS name, col_index, header,
               coalesce(arg_max(kind, turn), 'passthrough') AS match_kind
        FROM candidates LEFT JOIN picks USING (source_path, col_index)
        GROUP BY source_path, col_index, header
    )
    SELECT * FROM named WHERE name IN (SELECT name FROM targets)
    QUALIFY col_index = min(col_index) OVER (PARTITION BY source_path, name)"""


RESOLVE_HEADERS_SQL = _mapping_sql(INCOME)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List header variants and their canonical columns, to help maintain the header mapping."""
    return sheet_checks.header_drift(read_table(spark, data_dir, "sheet_rows"))


HEADER_DRIFT_SQL = f"""
SELECT header, coalesce(name, 'unmapped') AS name, count(DISTINCT source_path) AS files,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM ({candidate_columns_sql(INCOME)})
LEFT JOIN ({RESOLVE_HEADERS_SQL}) USING (source_path, col_index, header)
GROUP BY ALL
"""


def project_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every file's raw cells onto the canonical schema, before any cleaning."""
    raw_df = conform.extract_sheet_lines(read_table(spark, data_dir, "sheet_rows"))
    return raw_df.select("source_path", "row_index", *INCOME.names)


def _canonical_sql(spec: ReportSpec) -> str:
    column_exprs = ", ".join(
        f"max(cells[col_index + 1]) FILTER (name = '{n}') AS {n}" for n in spec.names
    )
    return f"""
    SELECT source_path, row_index, {column_exprs}
    FROM ({selected_sheet_rows_sql(spec)}) LEFT JOIN ({_mapping_sql(spec)}) USING (source_path)
    WHERE row_index > 0 AND list_count(cells) > 0
    GROUP BY source_path, row_index"""


PROJECT_CANONICAL_SQL = _canonical_sql(INCOME)

RAW_NUMBERS_SQL = f"""
SELECT source_path, row_index, name, raw,
       if(name = 'lg_count', try_cast(unsigned AS INT), unsigned) AS unsigned,
       if(name = 'lg_count', try_cast(signed AS INT), signed) AS signed
FROM (SELECT *, {number("raw")} AS unsigned, {number("raw", signed=True)} AS signed
      FROM ({PROJECT_CANONICAL_SQL})
      UNPIVOT INCLUDE NULLS (raw FOR name IN ({", ".join(INCOME.measure_names)})))
"""


def clean_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw numeric cell with the integer it is parsed to during the load."""
    return sheet_checks.trace_numbers(read_table(spark, data_dir, "sheet_rows"))


CLEAN_NUMBER_SQL = f"""
SELECT source_path, row_index, name, raw, coalesce(unsigned, 0) AS value
FROM ({RAW_NUMBERS_SQL}) WHERE raw IS NOT NULL
"""


def conform_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw sheet rows to typed income rows with period, administration and lineage."""
    tables = read_tables(
        spark, data_dir, "sheet_rows", "beneficiaries", "administrations"
    )
    return conform.conform_reports(*tables)


def conformed_sql(spec: ReportSpec) -> str:
    """Return SQL that selects typed rows from the sheets described by ``spec``."""
    measure_exprs = ", ".join(
        f"coalesce(try_cast({number(c.name, spec.keep_signs)} AS {c.dtype}), 0) AS {c.name}"
        for c in spec.measures
    )
    labels_sql = "SELECT label FROM lines UNION SELECT label FROM listed"
    fuzzy_matches_sql = f"""
        UNION ALL
        SELECT typed.label, min(listed.state), true
        FROM (SELECT label FROM lines EXCEPT SELECT label FROM listed) typed JOIN listed
          ON abs(length(typed.label) - length(listed.label)) <= 1
        WHERE {edit_distance_sql("typed.label", "listed.label", labels_sql)} = 1
        GROUP BY typed.label HAVING count(*) = 1"""
    filename_expr = "source_file[:-6]" if spec.strip_extension else "source_file"
    return f"""
    WITH lines AS (SELECT *, {label("state")} AS label FROM ({_canonical_sql(spec)})),
    listed AS (SELECT upper(state) AS label, state, false AS name_repaired FROM beneficiaries),
    known AS (SELECT * FROM listed {fuzzy_matches_sql if spec.repair_names else ""})
    SELECT source_path, row_index, known.state, {measure_exprs}, year, month_number, month_name,
           disbursement_date, {president_on_date_sql("disbursement_date")} AS president, source_file
           {", name_repaired" if spec.repair_names else ""}
    FROM lines JOIN known USING (label)
    JOIN ({file_periods_sql("sheet_rows", filename_expr)}) USING (source_path)
    WHERE month_number > 0 AND {IS_REPORT_PREDICATE}"""


CONFORM_REPORTS_SQL = conformed_sql(INCOME)


def reload_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``conform_reports`` with repairs for skipped files, dropped signs and misspellings."""
    tables = read_tables(
        spark, data_dir, "sheet_rows", "beneficiaries", "administrations"
    )
    return conform.conform_reports(*tables, INCOME_WITH_REPAIRS)


RELOAD_WITH_REPAIRS_SQL = conformed_sql(INCOME_WITH_REPAIRS)
