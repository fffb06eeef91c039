"""Test the storage location and cleanup of intermediate results."""

import os
from types import SimpleNamespace

import pytest

from tallyloom.workspace import materialize, drop_scratch_tables, get_shared_folder


def session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    stub_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(stub_session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master, {}))


def test_local_session_falls_back_to_local_folder():
    assert get_shared_folder(session("local[2]", {})).startswith("file:")


def test_materialize_writes_files_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    folder = get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 5
    assert materialized_df.inputFiles() and all(
        folder in path for path in materialized_df.inputFiles()
    )


def test_drop_scratch_tables_deletes_only_scratch_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(5), "numbers")
    scratch_files = [path.removeprefix("file://") for path in scratch_df.inputFiles()]
    drop_scratch_tables(external_df, scratch_df, scratch_df)
    assert external_df.count() == 5
    assert not any(map(os.path.exists, scratch_files))
