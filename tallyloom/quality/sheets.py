"""Sheet-level diagnostics for a load: inferred headers, rejected rows and coerced values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from tallyloom.functions.numbers import clean_number, exact_sum, parse_number
from tallyloom.functions.text import strip_ws
from tallyloom.operators.conform import (
    extract_valid_lines,
    extract_report_lines,
    extract_sheet_lines,
)
from tallyloom.operators.manifest import attach_period, discover_files
from tallyloom.operators.members import canonical_names, filter_members, spellings
from tallyloom.operators.sheets import select_sheet, resolve_sheet_layouts
from tallyloom.operators.similarity import find_fuzzy_matches
from tallyloom.operators.skew import skew_join
from tallyloom.schemas import AMOUNT_COLUMNS
from tallyloom.spec import INCOME, ReportSpec
from tallyloom.workspace import materialize

_LINE_KEY = ("source_path", "row_index")


def build_sheet_audit(
    sheet_rows: DataFrame, loaded_rows: DataFrame, spec: ReportSpec
) -> DataFrame:
    """Return the load status and loaded row count of each workbook in ``sheet_rows``.

    A sheet without a state column gets the status ``no_valid_rows``.
    """
    sheets = select_sheet(discover_files(sheet_rows, spec.years), spec)
    return (
        attach_period(sheets, spec.strip_extension)
        .join(loaded_rows.groupBy("source_path").count(), "source_path", "left")
        .selectExpr(
            "source_path",
            "year",
            "month_number",
            """CASE WHEN month_number = 0 THEN 'no_month'
                    WHEN sheet_index IS NULL THEN 'no_sheet'
                    WHEN count IS NULL THEN 'no_valid_rows'
                    ELSE 'ok' END AS status""",
            "coalesce(count, 0) AS row_count",
            "'sheets found: ' || array_join(sheet_names, ', ') AS detail",
        )
    )


def build_header_mapping(sheet_rows: DataFrame, spec: ReportSpec = INCOME) -> DataFrame:
    """Return the source column and match method for each file and canonical column name."""
    mapping = resolve_sheet_layouts(sheet_rows, spec).selectExpr(
        "source_path", "inline_outer(mapping)"
    )
    return mapping.filter("col_index IS NOT NULL")


def header_drift(sheet_rows: DataFrame, spec: ReportSpec = INCOME) -> DataFrame:
    """Return each header variant with its canonical name, file count, and first and last use."""
    header_variants_expr = """
        array_distinct(transform(candidates, c -> named_struct(
            'header', c.header,
            'name', get(filter(mapping, m -> m.col_index = c.col_index), 0).name)))"""
    return (
        resolve_sheet_layouts(sheet_rows, spec)
        .selectExpr("modified_at", f"inline({header_variants_expr})")
        .fillna({"name": "unmapped"})
        .groupBy("header", "name")
        .agg(
            expr("count(*) AS files"),
            expr("min(modified_at) AS first_seen"),
            expr("max(modified_at) AS last_seen"),
        )
    )


def unpivot_measures(
    lines: DataFrame, id_columns: Sequence[str], spec: ReportSpec = INCOME
) -> DataFrame:
    """Unpivot raw lines to one row per measure, retaining ``id_columns``.

    Each row has the measure's ``name``, ``col_index`` and ``raw`` text, plus two parsed values:
    ``unsigned`` treats dashes as zeros and ``signed`` treats them as minus signs. Either is null if
    the text cannot be parsed or overflows the measure's data type.
    """
    stack_args = ", ".join(
        f"'{name}', positions[{index}], {name}"
        for index, name in enumerate(spec.measure_names, start=1)
    )
    unpivoted = lines.selectExpr(
        *id_columns,
        f"stack({len(spec.measures)}, {stack_args}) AS (name, col_index, raw)",
    )
    parsed_columns = {
        "unsigned": parse_number("raw"),
        "signed": parse_number("raw", keep_signs=True),
    }

    def build_cast_expr(column: str) -> str:
        casts = (
            f"WHEN '{measure.name}' THEN try_cast({column} AS {measure.dtype})"
            for measure in spec.measures
        )
        return f"bigint(CASE name {' '.join(casts)} END)"

    return unpivoted.withColumns(parsed_columns).withColumns(
        {c: expr(build_cast_expr(c)) for c in parsed_columns}
    )


def _parsed_value_column(spec: ReportSpec) -> str:
    return "signed" if spec.keep_signs else "unsigned"


def trace_numbers(sheet_rows: DataFrame, spec: ReportSpec = INCOME) -> DataFrame:
    """Return the raw text and parsed integer value of every non-null measure cell."""
    cells = unpivot_measures(
        extract_sheet_lines(sheet_rows, spec), _LINE_KEY, spec
    ).filter("raw IS NOT NULL")
    return cells.selectExpr(
        *_LINE_KEY, "name", "raw", f"coalesce({_parsed_value_column(spec)}, 0) AS value"
    )


def dash_rule_impact(
    sheet_rows: DataFrame, members: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Return loaded cells whose value depends on parsing a dash as a zero or as a minus sign."""
    lines = filter_members(extract_report_lines(sheet_rows, spec), members)
    return (
        unpivot_measures(lines, [*_LINE_KEY, "state"], spec)
        .filter("contains(raw, '-') AND raw RLIKE '[1-9]'")
        .selectExpr(
            *_LINE_KEY,
            "name",
            "state",
            "raw",
            "coalesce(unsigned, 0) AS loaded_value",
            "coalesce(signed, 0) AS signed_value",
        )
        .filter("loaded_value != signed_value")
    )


def zero_origins(
    sheet_rows: DataFrame, members: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Count loaded values by year, measure and ``origin``: nonzero, or the reason they are zero."""
    lines = filter_members(extract_report_lines(sheet_rows, spec), members)
    origin_expr = f"""
        CASE WHEN {_parsed_value_column(spec)} != 0 THEN 'nonzero'
             WHEN col_index IS NULL THEN 'no_column'
             WHEN coalesce(raw, '') = '' THEN 'blank'
             WHEN replace(raw, '-', '') = '' THEN 'dash'
             WHEN {_parsed_value_column(spec)} = 0 THEN 'zero'
             ELSE 'unreadable' END AS origin"""
    return (
        unpivot_measures(lines, ["year"], spec)
        .withColumn("raw", strip_ws("raw"))
        .selectExpr("year", "name", origin_expr)
        .groupBy("year", "name", "origin")
        .agg(expr("count(*) AS cells"))
    )


def rejected_rows(
    sheet_rows: DataFrame, members: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Return lines that match no listed state, with the likely ``reason`` and their raw cells."""
    lines = extract_sheet_lines(sheet_rows, spec, wanted="key_header IS NOT NULL")
    reason_expr = f"""
        CASE WHEN coalesce(label, '') = '' THEN 'blank_name'
             WHEN endswith(label, 'TOTAL') THEN 'total'
             WHEN label = upper(key_header) THEN 'repeated_header'
             WHEN coalesce({", ".join(spec.measure_names)}) IS NULL THEN 'note'
             ELSE 'unknown_name' END AS reason"""
    return (
        canonical_names(lines, spellings(members))
        .filter("NOT listed")
        .withColumn("gross", clean_number(spec.total, spec.keep_signs))
        .selectExpr(*_LINE_KEY, "label", reason_expr, "gross", "cells")
    )


def unmatched_members(
    rejected: DataFrame, members: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Count rejected rows per file and unknown name, with the closest fuzzy state match, if any."""
    unknown_names = materialize(
        rejected.filter("reason = 'unknown_name'")
        .groupBy("source_path", "label")
        .agg(expr("count(*) AS row_count")),
        "unknown-names",
    )
    best_matches = (
        find_fuzzy_matches(
            unknown_names.select("label").distinct(), members, max_distance
        )
        .groupBy("label")
        .agg(expr("min(struct(distance, state)) AS best"))
    )
    return skew_join(unknown_names, best_matches, ["label"], "left").selectExpr(
        "source_path",
        "label",
        "row_count",
        "best.state AS nearest_state",
        "best.distance",
    )


def check_sheet_totals(
    sheet_rows: DataFrame,
    members: DataFrame,
    spec: ReportSpec = INCOME,
    amount_columns: Sequence[str] = AMOUNT_COLUMNS,
) -> DataFrame:
    """Reconcile each report's last total line with the sum of its loaded lines.

    Truncation to integers loses less than 1 per line, so ``agrees`` allows a difference of up to
    the line count.
    """
    total_row_expr = "if(label IN ('TOTAL', 'GRAND TOTAL'), row_index, NULL)"
    parsed_amounts = {
        name: when(isnotnull(name), clean_number(name, spec.keep_signs))
        for name in amount_columns
    }
    file_totals = (
        canonical_names(extract_report_lines(sheet_rows, spec), spellings(members))
        .withColumns({"total_row": expr(total_row_expr), **parsed_amounts})
        .groupBy("source_path")
        .agg(
            expr("count_if(listed) AS lines"),
            *(
                expr(f"max_by({name}, total_row) AS stated_{name}")
                for name in amount_columns
            ),
            *(
                exact_sum(f"if(listed, nvl({name}, 0), 0)", f"loaded_{name}")
                for name in amount_columns
            ),
        )
    )
    stack_args = ", ".join(
        f"'{name}', stated_{name}, loaded_{name}" for name in amount_columns
    )
    return (
        file_totals.selectExpr(
            "*", f"stack({len(amount_columns)}, {stack_args}) AS (name, stated, loaded)"
        )
        .filter("lines > 0 AND stated IS NOT NULL")
        .selectExpr(
            "source_path",
            "name",
            "stated",
            "loaded",
            "stated - loaded AS difference",
            "abs(stated - loaded) <= lines AS agrees",
        )
    )


def repair_preview(
    sheet_rows: DataFrame,
    members: DataFrame,
    proposed_spec: ReportSpec,
    current_spec: ReportSpec = INCOME,
) -> DataFrame:
    """Return the files whose row count or gross would change if loaded with ``proposed_spec``."""
    current_lines = extract_valid_lines(sheet_rows, members, current_spec).selectExpr(
        "*", "false AS proposed"
    )
    proposed_lines = extract_valid_lines(sheet_rows, members, proposed_spec).selectExpr(
        "*", "true AS proposed"
    )
    return (
        current_lines.unionByName(proposed_lines)
        .groupBy("source_path")
        .agg(
            expr("count_if(NOT proposed) AS rows_before"),
            expr("count_if(proposed) AS rows_after"),
            expr("count_if(proposed AND name_repaired) AS names_repaired"),
            exact_sum(f"if(proposed, 0, {current_spec.total})", "gross_before"),
            exact_sum(f"if(proposed, {proposed_spec.total}, 0)", "gross_after"),
        )
        .filter("rows_before != rows_after OR gross_before != gross_after")
    )
