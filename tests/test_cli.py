"""End-to-end tests for the CLI. All reports are synthetic."""

import pytest

from tallyloom.cli import main
from tests.builders import build_income_report, write_tree
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("command", ["refresh", "watch"])
def test_command_writes_rows_to_output_folder(spark, tmp_path, command):
    files = {"2024/2024 Aug x.xlsx": build_income_report(("Kano", 1))}
    assert (
        main(
            [command, write_tree(tmp_path / "in", files), str(tmp_path / "out")], spark
        )
        == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "rows"))
    assert collect_sorted_rows(loaded_df, "state", "president") == [("Kano", "Tinubu")]


def test_load_fails_without_input_files_or_target(spark, tmp_path):
    assert (
        main(
            ["load", str(tmp_path / "absent"), "--table", str(tmp_path / "out")], spark
        )
        == 1
    )
    with pytest.raises(SystemExit):
        main(["load", str(tmp_path)], spark)
