"""Test the warehouse, catalog and Parquet sinks, and fallback between them."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import expr
from pyspark.sql.classic.dataframe import DataFrame
from tallyloom.sinks.parquet import ParquetTable, save_table
from tallyloom.sinks.publish import write_with_fallback
from tallyloom.sinks.warehouse import (
    SCHEMA_CONFIG_KEY,
    URL_CONFIG_KEY,
    WarehouseTable,
    get_warehouse_table,
)
from tests.builders import make_df, make_income_row, month
from tests.compare import collect_sorted_rows

# Dummy password, used only for testing.
UNREACHABLE_TABLE = WarehouseTable("jdbc:nowhere:db;password=opensesame", "income")


@pytest.fixture(scope="module")
def income(spark):
    rows = [
        make_income_row("D'Or-Ọyo ", month(0), 2**63 - 1, source_file="é" * 40_000)
    ] * 2
    return make_df(
        spark, [*rows, make_income_row("abia", month(23), -1)], "monthly_income"
    )


def test_warehouse_preserves_types_and_values_on_overwrite_and_append(
    spark, income, configure
):
    configure({SCHEMA_CONFIG_KEY: "finance"})
    table = get_warehouse_table(spark, "income")
    table.write(make_df(spark, [(1,)], "unrelated int"))
    table.write(income)
    assert table.read(spark).dtypes == income.dtypes
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(income)

    table.write(income.select(*reversed(income.columns)), "append")
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
        income.union(income)
    )
    assert "finance.income" in str(table)


def test_warehouse_write_fails_if_row_count_exceeds_source(spark, income, monkeypatch):
    monkeypatch.setattr(DataFrame, "count", lambda df: 2)
    with pytest.raises(RuntimeError, match="holds 3 rows instead of 2"):
        get_warehouse_table(spark, "doubled").write(income)


def test_warehouse_url_is_read_from_config_and_redacted(spark, configure):
    configure({URL_CONFIG_KEY: UNREACHABLE_TABLE.url})
    table = get_warehouse_table(spark, "income")
    assert table == UNREACHABLE_TABLE
    assert "opensesame" not in f"{table} {table!r}"


def test_fallback_is_skipped_if_primary_sink_succeeds(spark, tmp_path, income):
    primary = ParquetTable(str(tmp_path / "first"))
    fallback = ParquetTable(str(tmp_path / "second"))
    result = write_with_fallback(income, [primary, fallback])
    assert (result.sink, result.errors) == (primary, ())
    assert fallback.read(spark).isEmpty()


def test_write_with_fallback_raises_if_all_sinks_fail(income):
    with pytest.raises(Py4JJavaError):
        write_with_fallback(income, [UNREACHABLE_TABLE, UNREACHABLE_TABLE])
    with pytest.raises(ValueError):
        write_with_fallback(income, [UNREACHABLE_TABLE], mode="ignore")


def test_parquet_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, income, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = ParquetTable(str(tmp_path / "income"))
    table.write(income)
    table.write(income.filter("year = 2021").select(*reversed(income.columns)))
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(
        income.filter("year = 2021")
    )


def test_append_casts_rows_to_table_schema(spark, tmp_path, income):
    table = ParquetTable(str(tmp_path / "income"))
    table.write(income.withColumn("lg_count", income.lg_count.cast("bigint")), "append")
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(income)


def test_in_place_writes_reject_mismatched_partition_layout(spark, tmp_path, income):
    table = ParquetTable(str(tmp_path / "flat"))
    income.write.parquet(table.path)
    operations = [
        lambda: table.write(income, "append"),
        lambda: table.replace_year(income, 2020),
        lambda: table.rewrite(income),
    ]
    for operation in operations:
        with pytest.raises(ValueError, match="not part of this table"):
            operation()
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(income)


def test_overwrite_does_not_delete_unrelated_files(tmp_path, income):
    (tmp_path / "2020 Jan Report.xlsx").touch()
    with pytest.raises(ValueError, match="not part of this table"):
        ParquetTable(str(tmp_path)).write(income)
    with pytest.raises(ValueError, match="not part of this table"):
        save_table(income, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["2020 Jan Report.xlsx"]


def make_year_df(spark, year, fail=False):
    """Build sorted rows for one year. With ``fail``, the last row fails the task that writes it."""
    rows = [
        make_income_row(f"state {i:03d}", date(year, 1 + i % 2, 1), i)
        for i in range(99)
    ]
    sorted_df = make_df(spark, rows, "monthly_income").orderBy(
        "year", "month_number", "state"
    )
    fault_expr = expr(
        f"if({fail} AND state = 'state 097', raise_error('disk full'), source_file)"
    )
    return sorted_df.withColumn("source_file", fault_expr)


def test_replace_year_preserves_data_on_failure_and_other_years_on_retry(
    spark, tmp_path, income
):
    table = ParquetTable(str(tmp_path))
    table.write(income)
    other_year_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("year=2020/*/*")
    }

    with pytest.raises(Exception, match="disk full"):
        table.replace_year(make_year_df(spark, 2021, fail=True), 2021)
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(income)

    table.replace_year(make_year_df(spark, 2021), 2021)
    expected_df = income.filter("year = 2020").union(make_year_df(spark, 2021))
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(expected_df)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("year=2020/*/*")
    } == other_year_mtimes
    for path in tmp_path.glob("year=2021/*/*.parquet"):
        states = pq.read_table(path, columns=["state"])["state"].to_pylist()
        assert states == sorted(states)
