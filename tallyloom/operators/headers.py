"""Map source headers to canonical columns, tolerating schema drift.

These transforms operate on *layouts*: rows that describe a sheet by its first row (``header``),
the indexes of columns with any value below the header (``filled``), and the indexes of columns
with values other than missing-value markers such as ``N/A`` (``with_data``). Representing headers
as data lets a single query plan handle any number of files with different schemas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform, when

from tallyloom.functions.sql import let, string_array_literal
from tallyloom.functions.text import strip_ws
from tallyloom.spec import ReportSpec

# For each expected header, the index of the matching column, or -1 if there is none.
_HEADER_MATCHES_TEMPLATE = """
transform({headers}, expected -> coalesce(
    get(filter(offered, c -> c.header = expected), 0).col_index,
    get(filter(offered, c -> contains(lower(c.header), lower(expected))
                          OR contains(lower(expected), lower(c.header))), 0).col_index,
    -1))"""

# For each canonical name, the leftmost column assigned to it, or null if there is none.
_COLUMN_ASSIGNMENTS_TEMPLATE = """
transform({names}, (standard, i) -> get(filter(offered, c ->
    if(c.col_index = picks[i],
       NOT array_contains(slice(picks, i + 2, size(picks)), c.col_index),
       c.header = standard AND NOT array_contains(picks, c.col_index))), 0))"""

_MAPPING_TEMPLATE = """
transform({owners}, (c, i) -> named_struct(
    'name', {names}[i],
    'col_index', c.col_index,
    'header', c.header,
    'match_kind', CASE WHEN c IS NULL THEN NULL
                       WHEN c.col_index != picks[i] THEN 'passthrough'
                       WHEN c.header = {headers}[i] THEN 'exact'
                       ELSE 'fuzzy' END))"""


def normalize_headers(layouts: DataFrame) -> DataFrame:
    """Trim each header, preserving case and inner whitespace."""
    return layouts.withColumn("header", transform("header", strip_ws))


def drop_empty_columns(layouts: DataFrame) -> DataFrame:
    """Add ``candidates``: the non-empty columns that have a header, in left-to-right order.

    Empty columns are excluded so that a stray header such as ``Total`` cannot win a fuzzy match.
    """
    candidates_sql = """
        filter(transform(header, (text, at) -> named_struct('col_index', at, 'header', text)),
               c -> c.header IS NOT NULL AND array_contains(filled, c.col_index))"""
    return layouts.withColumn("candidates", expr(candidates_sql))


def resolve_headers(
    layouts: DataFrame, spec: ReportSpec, *others: ReportSpec
) -> DataFrame:
    """Add ``candidates`` and ``mapping``, which has one entry per spec column, in spec order.

    Each expected header matches the leftmost identical header (``exact``), falling back to the
    leftmost case-insensitive substring match in either direction (``fuzzy``). If several expected
    headers match the same column, the last one takes precedence and the rest are not rematched. An
    unmatched column keeps its header if that is already a canonical name (``passthrough``). If two
    columns resolve to the same name, the leftmost is kept. Only candidates with data are
    considered. Entries with no source column have a null ``col_index``.

    A layout whose ``sheet_key`` matches one of ``others`` is resolved against that spec instead.
    """
    mapping = _header_mapping_expr(spec)
    for other in others:
        mapping = when(
            col("sheet_key") == other.sheet_key, _header_mapping_expr(other)
        ).otherwise(mapping)
    return drop_empty_columns(normalize_headers(layouts)).withColumn("mapping", mapping)


def _header_mapping_expr(spec: ReportSpec) -> Column:
    headers = string_array_literal(column.header for column in spec.columns)
    names = string_array_literal(spec.names)
    entries_sql = _MAPPING_TEMPLATE.format(
        owners=_COLUMN_ASSIGNMENTS_TEMPLATE.format(names=names),
        names=names,
        headers=headers,
    )
    candidates_sql = "filter(candidates, c -> array_contains(with_data, c.col_index))"
    mapping_sql = let(
        "picks", _HEADER_MATCHES_TEMPLATE.format(headers=headers), entries_sql
    )
    return expr(let("offered", candidates_sql, mapping_sql))
