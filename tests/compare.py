"""Helpers for comparing a DataFrame with expected rows or a DuckDB query over the same tables."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tallyloom.schemas import TABLE_SCHEMAS
from tallyloom.sources.tables import table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal ignoring order, with a rounding tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> list:
    """Assert that ``df`` has the same column names and rows as the query, and return those rows."""
    relation = connection.sql(sql)
    expected = relation.fetchall()
    assert df.columns == relation.columns
    assert_same_rows(df.collect(), expected)
    return expected


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13)
    return a == b
