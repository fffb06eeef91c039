"""Transform raw sheet rows into typed rows, processing all files in a single query plan."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallyloom.functions.numbers import parse_number
from tallyloom.operators.manifest import attach_lineage, attach_period, discover_files
from tallyloom.operators.members import canonical_names, spellings, add_fuzzy_spellings
from tallyloom.operators.sheets import (
    drop_empty_rows,
    join_layouts,
    resolve_sheet_layouts,
)
from tallyloom.operators.terms import assign_period
from tallyloom.spec import INCOME, ReportSpec
from tallyloom.workspace import materialize

# File-level metadata columns carried by every line.
FILE_COLUMNS = (
    "source_path",
    "modified_at",
    "year",
    "month_number",
    "month_name",
    "disbursement_date",
    "source_file",
)


def locate_columns(layouts: DataFrame) -> DataFrame:
    """Add the column ``positions`` and the ``key_header`` from each layout's header mapping."""
    return layouts.selectExpr(
        "*", "mapping.col_index AS positions", "mapping[0].header AS key_header"
    )


def project_canonical(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add the spec's columns as raw strings, null if a column is missing or a row is too short."""
    return rows.selectExpr(
        "*",
        *(f"get(cells, positions[{i}]) AS {name}" for i, name in enumerate(spec.names)),
    )


def cast_schema(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Cast measures to their declared types. Unparseable or out-of-range values become null."""
    parse_exprs = {
        name: parse_number(name, spec.keep_signs) for name in spec.measure_names
    }
    cast_exprs = {
        c.name: expr(f"try_cast({c.name} AS {c.dtype})") for c in spec.measures
    }
    return rows.withColumns(parse_exprs).withColumns(cast_exprs)


def fill_measures(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Fill null measures with 0, as the published table treats unreported values as zero."""
    return rows.fillna(0, spec.measure_names)


def union_reports(*batches: DataFrame) -> DataFrame:
    """Union batches by column name without deduplicating. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def sort_fact(rows: DataFrame, *tiebreakers: str) -> DataFrame:
    """Sort by month, then state, which is the sort order of the published tables.

    Sorting by the partition columns first avoids a second sort in the writer. ``tiebreakers`` are
    lineage columns that let the range partitioner split a skewed state and month, even if all of
    its rows are duplicates.
    """
    return rows.orderBy("year", "month_number", "state", *tiebreakers)


def extract_sheet_lines(
    rows: DataFrame, spec: ReportSpec = INCOME, wanted: str = "true"
) -> DataFrame:
    """Return the non-empty data rows of the spec's sheet, mapped to its columns but not cleaned.

    ``wanted`` is a SQL predicate that filters sheets on ``positions`` or ``key_header``.
    """
    layouts = locate_columns(resolve_sheet_layouts(rows, spec))
    lines = join_layouts(drop_empty_rows(rows), layouts, spec, wanted=wanted)
    return project_canonical(lines, spec)


def extract_report_lines(rows: DataFrame, spec: ReportSpec = INCOME) -> DataFrame:
    """Like ``extract_sheet_lines``, but limited to loadable files and with period columns added."""
    return project_canonical(_join_dated_layouts(rows, spec), spec)


def _join_dated_layouts(
    rows: DataFrame, spec: ReportSpec, *other_specs: ReportSpec
) -> DataFrame:
    rows = discover_files(rows, spec.years)
    layouts = (
        resolve_sheet_layouts(rows, spec, *other_specs)
        .transform(locate_columns)
        .transform(attach_lineage)
        .transform(attach_period, spec.strip_extension)
    )
    return join_layouts(
        drop_empty_rows(rows), layouts, spec, *other_specs, wanted="month_number > 0"
    )


def clean_lines(lines: DataFrame, members: DataFrame, spec: ReportSpec) -> DataFrame:
    """Cast and fill measures and standardize state names, without filtering any lines."""
    typed_df = lines.transform(cast_schema, spec).transform(fill_measures, spec)
    if not spec.repair_names:
        return canonical_names(typed_df, spellings(members))
    typed_df = materialize(typed_df, "typed-lines")
    return canonical_names(
        typed_df, materialize(add_fuzzy_spellings(typed_df, members), "spellings")
    )


def extract_valid_lines(
    rows: DataFrame, members: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Return typed lines that match a listed state, with file metadata and ``name_repaired``."""
    lines = extract_report_lines(rows, spec).select(
        *FILE_COLUMNS, "row_index", *spec.names
    )
    return clean_lines(lines, members, spec).filter("listed").drop("label", "listed")


def build_ledger(rows: DataFrame, members: DataFrame, *specs: ReportSpec) -> DataFrame:
    """Return the valid lines of several sheet types at the read cost of a single type.

    Each line has its ``sheet_key``, and measures from other sheet types are 0. The first spec's
    years and repair settings apply to all specs.
    """
    lines = _join_dated_layouts(rows, *specs)
    measure_exprs = {
        name: when(
            col("sheet_key") == spec.sheet_key, expr(f"get(cells, positions[{i}])")
        )
        for spec in specs
        for i, name in enumerate(spec.measure_names, start=1)
    }
    raw_df = lines.withColumns(
        {"state": expr("get(cells, positions[0])"), **measure_exprs}
    )
    combined_spec = replace(
        specs[0], measures=sum((spec.measures for spec in specs), ())
    )
    raw_df = raw_df.select(
        *FILE_COLUMNS, "sheet_key", "row_index", *combined_spec.names
    )
    return (
        clean_lines(raw_df, members, combined_spec)
        .filter("listed")
        .drop("label", "listed")
    )


def conform_reports(
    rows: DataFrame, members: DataFrame, terms: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Conform sheet rows to the published schema, prefixed with their source file and row index.

    Only lines that match a listed state are kept. Rows are not deduplicated and totals are not
    recomputed. If the spec enables name repair, ``name_repaired`` flags the recovered rows.
    """
    lines = assign_period(extract_valid_lines(rows, members, spec), terms, spec.years)
    return lines.select(
        *spec.traced_columns, *(["name_repaired"] if spec.repair_names else [])
    )


def conform_sheets(
    rows: DataFrame, members: DataFrame, terms: DataFrame, *specs: ReportSpec
) -> list[DataFrame]:
    """Return one ``conform_reports``-style table per sheet type, from a single materialized pass.

    The first spec's years and repair settings apply to all specs.
    """
    ledger = assign_period(build_ledger(rows, members, *specs), terms, specs[0].years)
    ledger = materialize(ledger, "ledger")
    return [
        ledger.filter(col("sheet_key") == spec.sheet_key).select(*spec.traced_columns)
        for spec in specs
    ]
