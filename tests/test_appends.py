"""Tests for failed, interrupted and repeated appends. All reports are synthetic."""

import pytest

from tallyloom.cli import main
from tallyloom.sinks.swap import Commit
from tallyloom.storage import Location
from tests.builders import build_income_report, write_tree
from tests.crashes import MARK, RECORD, ROWS, income, move_like_an_object_store

KEY = "../July's reports=1"
CRASH_POINTS = {
    "record": (Location, "move_to", RECORD),
    "mark": (Location, "move_to", MARK),
    "rows": (Location, "move_to", ROWS, move_like_an_object_store),
    "receipt": (Commit, "record_folder", 1),
}


@pytest.fixture(scope="module")
def old(spark):
    return income(spark, "Old", [0, 12]).cache()


@pytest.fixture(scope="module")
def new(spark):
    """Return rows for an existing month, a new month in an existing year, and a new year."""
    return income(spark, "New", [12, 13, 24]).cache()


def test_append_with_key_is_idempotent(spark, tmp_path, caplog):
    base = write_tree(
        tmp_path / "in", {"2023/2023 May x.xlsx": build_income_report(("Lagos", 1))}
    )
    command = ["load", base, "--table", str(tmp_path / "income"), "--key", "2023-05"]
    for _ in range(2):
        assert main([*command, "--mode", "append"], spark) == 0
    assert spark.read.parquet(str(tmp_path / "income")).count() == 1
    assert "were already in" in caplog.text
    with pytest.raises(SystemExit):
        main(command, spark)
