"""Select each file's target sheet and resolve its layout from a table of sheet rows.

Sheet rows are unordered and may be skewed towards one consolidated file. Each file is therefore
aggregated and joined to its layout in blocks, so that no single task processes a whole large file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, when

from tallyloom.functions.sql import text_literal
from tallyloom.functions.text import MISSING_VALUE_MARKERS, strip_ws
from tallyloom.operators.headers import resolve_headers
from tallyloom.session import get_parallelism
from tallyloom.spec import ReportSpec

ROWS_PER_BLOCK = 10_000
_BLOCK_INDEX_EXPR = f"row_index DIV {ROWS_PER_BLOCK}"
_SHEET_KEY_COLUMNS = ("source_path", "modified_at", "sheet_key")


def _sheet_key_expr() -> Column:
    return lower(strip_ws("sheet_name"))


def _is_wanted_sheet(*specs: ReportSpec) -> Column:
    return _sheet_key_expr().isin([spec.sheet_key for spec in specs])


def select_sheet(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """Return each file's first sheet matching the spec, if any, and the names of all its sheets."""
    sheets = rows.groupBy("source_path", "sheet_index", "sheet_name").count()
    return (
        sheets.withColumn(
            "wanted_index", when(_is_wanted_sheet(spec), col("sheet_index"))
        )
        .groupBy("source_path")
        .agg(
            expr("min(wanted_index) AS sheet_index"),
            expr("min_by(sheet_name, wanted_index) AS sheet_name"),
            expr("coalesce(min_by(count, wanted_index), 0) AS row_count"),
            expr(
                "sort_array(collect_list(struct(sheet_index, sheet_name))).sheet_name"
                " AS sheet_names"
            ),
        )
    )


def resolve_sheet_layouts(rows: DataFrame, *specs: ReportSpec) -> DataFrame:
    """Return one layout per file and matching spec, with its resolved headers and ``blocks``."""
    missing_markers = ", ".join(map(text_literal, sorted(MISSING_VALUE_MARKERS)))

    def column_indexes_sql(condition: str) -> str:
        positions = f"transform(shape, (is_data, at) -> if({condition}, at, -1))"
        return f"array_distinct(flatten(transform(collect_set(shape), shape -> {positions})))"

    blocks = (
        rows.filter(_is_wanted_sheet(*specs))
        .withColumn("sheet_key", _sheet_key_expr())
        .selectExpr(
            *_SHEET_KEY_COLUMNS,
            "sheet_index",
            f"{_BLOCK_INDEX_EXPR} AS block",
            "if(row_index = 0, cells, NULL) AS header",
            f"transform(if(row_index > 0, cells, NULL), cell -> cell NOT IN ({missing_markers})) AS shape",
        )
        .groupBy(*_SHEET_KEY_COLUMNS, "sheet_index", "block")
        .agg(
            expr("any_value(header, true) AS header"),
            expr(f"{column_indexes_sql('is_data IS NOT NULL')} AS filled"),
            expr(f"{column_indexes_sql('is_data')} AS with_data"),
        )
    )
    # Header matching is expensive relative to the data size, so set the partition count explicitly.
    layouts = (
        blocks.repartition(get_parallelism(rows.sparkSession), "source_path")
        .groupBy(*_SHEET_KEY_COLUMNS)
        .agg(
            expr("min(sheet_index) AS sheet_index"),
            expr(
                "collect_list(struct(sheet_index, block, header, filled, with_data)) AS parts"
            ),
        )
        .withColumn(
            "parts", expr("filter(parts, part -> part.sheet_index = sheet_index)")
        )
        .selectExpr(
            *_SHEET_KEY_COLUMNS,
            "sheet_index",
            "parts.block AS blocks",
            "flatten(array_compact(parts.header)) AS header",
            "array_except(flatten(parts.filled), array(-1)) AS filled",
            "array_except(flatten(parts.with_data), array(-1)) AS with_data",
        )
    )
    return resolve_headers(layouts, *specs)


def join_layouts(
    rows: DataFrame, layouts: DataFrame, *specs: ReportSpec, wanted: str = "true"
) -> DataFrame:
    """Join data rows to their sheet's layout, keeping layouts that match the ``wanted`` predicate.

    Both sides grow with the input files and Spark underestimates their size, so this uses a
    sort-merge join, which can spill to disk.
    """
    data_rows = rows.filter(_is_wanted_sheet(*specs)).filter("row_index > 0")
    # In a filter, a path predicate would be pushed down to both scans and evaluated for every row.
    block_layouts = layouts.selectExpr(
        "*", f"explode(if({wanted}, blocks, NULL)) AS block"
    )
    return (
        data_rows.selectExpr(
            "source_path",
            "sheet_index",
            f"{_BLOCK_INDEX_EXPR} AS block",
            "row_index",
            "cells",
        )
        .join(
            block_layouts.hint("shuffle_merge"), ["source_path", "sheet_index", "block"]
        )
        .drop("block", "blocks")
    )


def drop_empty_rows(rows: DataFrame) -> DataFrame:
    """Drop the rows in which every cell is null."""
    return rows.filter("array_max(cells) IS NOT NULL")
