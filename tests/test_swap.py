"""Test overwrites that crash at each step without running any cleanup."""

from itertools import count
from unittest.mock import patch

import pytest
from tallyloom.sinks.parquet import ParquetTable
from tallyloom.sinks.warehouse import get_warehouse_table
from tallyloom.sources.tables import read_table
from tallyloom.storage import Location
from tests.compare import collect_sorted_rows
from tests.crashes import income

DATABASE_NAMES = (f"swaps_{number}" for number in count())


def test_overwrite_rename_count_is_independent_of_file_count(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "numbers"), "id bigint", partition_by=())
    table.write(spark.range(1))
    with patch.object(
        Location, "move_to", autospec=True, side_effect=Location.move_to
    ) as mock_move:
        table.write(spark.range(20, numPartitions=20))
    assert mock_move.call_count == 4 and len(table.read(spark).inputFiles()) == 20


def test_warehouse_overwrite_supports_quoted_qualified_table_name(spark):
    table = get_warehouse_table(spark, 'ledgers."Monthly income"')
    for state in ("Old", "New"):
        table.write(df := income(spark, state, [0]))
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(df)
