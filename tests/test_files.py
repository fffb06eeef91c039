"""Tests for listing, reading and restoring folder trees."""

import os
import tracemalloc
from datetime import UTC, datetime
from itertools import islice
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow.fs import FileInfo, FileType, LocalFileSystem
from pyspark.errors import PythonException

from tallyloom.operators.manifest import discover_files, partition_inventory
from tallyloom.sources.files import (
    FolderTree,
    _expand_folders,
    fetch_contents,
    unpack_archive,
)
from tallyloom.sources.folders import LIST_PAGE_SIZE, folder_entries
from tests.builders import make_df, write_tree
from tests.compare import collect_sorted_rows

YEARS = (2020, 2021, 2022, 2023)
WORKBOOKS = {
    "2020/plain.xlsx": b"12",
    "2020/empty.xlsx": b"",
    "2020/_hidden.xlsx": b"1",
    "2020/.dot/a%20b+c [1]:*é.xlsx": b"123",
    "2021/a/b/c/d/2022/deep.xlsx": b"1",
    "2021/folder.xlsx/inner.xlsx": b"1",
}
OTHER_FILES = {
    "2020/~$plain.xlsx": b"1",
    "2020/a/upper.XLSX": b"1",
    "2021/notes.txt.gz": b"not compressed",
    "2019/early.xlsx": b"1",
    "2020 old/x.xlsx": b"1",
    "2023": b"a file, not a folder",
}


@pytest.fixture
def tree(tmp_path):
    base = tmp_path / "100% répôrts"
    (base / "2022").mkdir(parents=True)
    return FolderTree(write_tree(base, WORKBOOKS | OTHER_FILES))


@pytest.mark.parametrize("spread_levels", [1, 3])
def test_lists_all_workbooks_with_paths_unchanged(spark, tree, spread_levels):
    files_df = discover_files(
        FolderTree(tree.base, spread_levels).listing(spark, YEARS).files, YEARS
    )
    assert dict(collect_sorted_rows(files_df, "source_path", "size_bytes")) == {
        path: len(content) for path, content in WORKBOOKS.items()
    }


def test_upload_times_are_in_utc(spark, tree):
    uploaded_at = datetime(2021, 3, 4, 5, 6, 7)
    os.utime(
        f"{tree.base}/2020/plain.xlsx", (0, uploaded_at.replace(tzinfo=UTC).timestamp())
    )
    mtimes = dict(
        collect_sorted_rows(
            tree.listing(spark, [2020]).files, "source_path", "modified_at"
        )
    )
    assert mtimes["2020/plain.xlsx"] == uploaded_at


def test_inventory_distinguishes_empty_and_missing_folders(spark, tree):
    present_years = tree.present_years(spark, YEARS)
    assert collect_sorted_rows(
        partition_inventory(tree.listing(spark, YEARS).files, YEARS, present_years)
    ) == [
        (2020, True, 3, 4, 2),
        (2021, True, 0, 2, 1),
        (2022, True, 0, 0, 0),
        (2023, False, 0, 0, 0),
    ]


def test_lists_flat_folder_in_constant_memory(tmp_path):
    def measure_peak_memory(file_count):
        (tmp_path / str(file_count)).mkdir()
        for i in range(file_count):
            (tmp_path / f"{file_count}/{i:0200d}.xlsx").touch()
        root_batch = pa.RecordBatch.from_pylist(
            [{"source_path": str(file_count), "is_folder": True}]
        )
        tracemalloc.start()
        try:
            pages = _expand_folders(
                lambda _: (NoBulkListingFileSystem(), tmp_path), "", True, [root_batch]
            )
            assert (
                sum(len(page["modified_at"].drop_null()) for page in pages)
                == file_count
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_peak = measure_peak_memory(3 * LIST_PAGE_SIZE)
    assert measure_peak_memory(12 * LIST_PAGE_SIZE) < 1.2 * baseline_peak


class NoBulkListingFileSystem(LocalFileSystem):
    def get_file_info(self, path):
        assert isinstance(path, str)
        return super().get_file_info(path)


def test_object_store_listing_fetches_pages_lazily():
    requested_pages = []

    def list_pages(path):
        for page in range(3):
            requested_pages.append(page)
            yield [
                FileInfo(f"{path}/{page}{i}", FileType.File, size=i) for i in range(2)
            ]
        raise PermissionError("expired")

    entries = folder_entries(
        SimpleNamespace(list_pages=list_pages), "bucket", "2020", True
    )
    first_paths = [entry["source_path"] for entry in islice(entries, 3)]
    assert (first_paths, requested_pages) == (["2020/00", "2020/01", "2020/10"], [0, 1])
    assert list(entries)[-1] == {
        "source_path": "2020/",
        "error": "PermissionError: expired",
    }


def test_listing_follows_symlinks_and_skips_non_regular_files(spark, tmp_path):
    write_tree(tmp_path, {"2020/a.xlsx": b"1", "elsewhere/b.xlsx": b"12"})
    (tmp_path / "2020/folder").symlink_to(tmp_path / "elsewhere")
    (tmp_path / "2020/broken.xlsx").symlink_to(tmp_path / "gone")
    os.mkfifo(tmp_path / "2020/pipe.xlsx")
    files_df = FolderTree(str(tmp_path)).listing(spark, [2020]).files
    assert dict(collect_sorted_rows(files_df, "source_path", "size_bytes")) == {
        "2020/a.xlsx": 1,
        "2020/folder/b.xlsx": 2,
    }


def test_unpacking_restores_every_file_byte_for_byte(spark, tmp_path):
    files = WORKBOOKS | OTHER_FILES
    archive_df = make_df(
        spark, [(path, None, data) for path, data in files.items()], "report_files"
    )
    unpack_archive(archive_df, str(tmp_path))
    restored = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes() for path in restored
    } == files


def test_unpacking_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(
        spark, [("2020/../../escaped.xlsx", None, b"1")], "report_files"
    )
    with pytest.raises(PythonException, match="not a plain path"):
        unpack_archive(archive_df, str(tmp_path / "base"))
    assert not (tmp_path / "escaped.xlsx").exists()


def fetched(paths, filesystem, root):
    rows = [
        {"source_path": path, "content": None, "base": "remote://x"} for path in paths
    ]
    files = fetch_contents(
        [pa.RecordBatch.from_pylist(rows)], lambda uri: (filesystem, root)
    )
    return [(file["source_path"], content) for file, content in files]


def test_fetch_preserves_order_and_returns_error_for_missing_file(tmp_path):
    contents = {f"2020/{i}.xlsx": bytes([i]) for i in range(40)}
    root = write_tree(tmp_path, contents)
    (_, error), *others = fetched(
        ["2020/gone.xlsx", *contents], LocalFileSystem(), root
    )
    assert isinstance(error, FileNotFoundError)
    assert others == list(contents.items())


def test_transient_error_propagates_to_trigger_task_retry():
    flaky_filesystem = Mock(open_input_file=Mock(side_effect=TimeoutError))
    with pytest.raises(TimeoutError):
        fetched(["2020/x.xlsx"], flaky_filesystem, "bucket")
