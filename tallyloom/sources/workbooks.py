"""Decode workbooks of any size on the executors, without a shuffle.

Zip archives are not splittable, so each workbook is read by a single task. The task keeps the file
and its shared strings compressed and streams the sheets, holding at most one block of rows in
memory.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions.text import MISSING_VALUE_MARKERS, WHITE_SPACE
from tallyloom.sources.files import FileSystemFactory, fetch_contents, open_filesystem
from tallyloom.sources.xlsx import SheetRow, Workbook

_CELLS_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "error": pa.string(),
        "sheet_names": pa.list_(pa.string()),
        "sheet_index": pa.int32(),
        "header": _CELLS_TYPE,
        "filled": pa.list_(pa.int32()),
        "with_data": pa.list_(pa.int32()),
        "rows": pa.list_(pa.struct({"row_index": pa.int32(), "cells": _CELLS_TYPE})),
    }
)
# Flush a block at this size. Each cell, even a blank one, counts as its length plus an overhead.
_MAX_BLOCK_SIZE = 1 << 20
_CELL_OVERHEAD = 8


def read_sheet_blocks(
    files_df: DataFrame,
    sheet_key: str | None = None,
    connect: FileSystemFactory = open_filesystem,
) -> DataFrame:
    """Decode every sheet of each file, or only the first whose name matches ``sheet_key``.

    Each block of ``rows`` includes the sheet's first row as ``header``, the indices of the columns
    with any non-empty cell below the header (``filled``), and the indices of those with a value
    other than a missing-value marker (``with_data``).

    A file that produces no blocks still yields one row: with an ``error`` if it is corrupt, with
    only ``sheet_names`` if the sheet is missing, and with neither if it was skipped because both
    ``content`` and ``base`` are null.
    """
    return files_df.select("source_path", "modified_at", "content", "base").mapInArrow(
        partial(_decode_files, sheet_key, connect=connect),
        from_arrow_schema(_BLOCK_SCHEMA, prefer_timestamp_ntz=True),
    )


def scan_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row, plus one ``error`` row per unreadable file."""
    return (
        read_sheet_blocks(files_df)
        .where("error IS NOT NULL OR size(rows) > 0")
        .selectExpr(
            "source_path",
            "modified_at",
            "sheet_index",
            "get(sheet_names, sheet_index) AS sheet_name",
            "inline_outer(rows)",
            "error",
        )
    )


def _decode_files(
    sheet_key: str | None,
    batches: Iterator[pa.RecordBatch],
    connect: FileSystemFactory = open_filesystem,
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for file, content in fetch_contents(batches, connect):
        for block, block_size in _decode_workbook(content, sheet_key):
            buffer.append(file | block)
            buffer_size += block_size + len(file["source_path"])
            if buffer_size >= _MAX_BLOCK_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _decode_workbook(
    content: bytes | OSError | None, sheet_key: str | None
) -> Iterator[tuple[dict, int]]:
    """Yield a workbook's blocks with their estimated sizes.

    Corruption anywhere invalidates the whole file, so every sheet is parsed before any row is
    emitted. Only sheets that were too large to buffer during that pass are read a second time.
    """
    if content is None:
        yield {}, 0
        return
    try:
        if isinstance(content, OSError):
            raise content
        workbook = Workbook(content)
        sheet_names, selected_sheets = _scan_sheets(workbook, sheet_key)
    except MemoryError:
        raise
    except Exception as error:
        yield {"error": f"{type(error).__name__}: {error}"}, 0
        return
    if not selected_sheets:
        yield {"sheet_names": sheet_names}, 0
    for index, (_, rows) in enumerate(workbook.sheets()):
        if sheet := selected_sheets.get(index):
            layout = sheet.layout() | {"sheet_names": sheet_names, "sheet_index": index}
            for block, block_size in _chunk_rows(
                rows if sheet.rows is None else sheet.rows
            ):
                yield layout | {"rows": block}, block_size


class _SheetScan:
    """The result of scanning a sheet: its layout, and its ``rows`` if they fit in ``capacity``."""

    def __init__(self, rows: Iterable[SheetRow], capacity: int) -> None:
        self.rows: list[SheetRow] | None = []
        self.weight = 0
        self._header = {}
        self._filled = set()
        self._with_data = set()
        for row_index, cells in rows:
            if not row_index:
                self._header = self._header or cells
            elif not self._with_data.issuperset(cells):
                self._filled.update(cells)
                self._with_data.update(
                    i for i in cells if cells[i] not in MISSING_VALUE_MARKERS
                )
            self.weight += _estimate_row_size(cells)
            if self.weight <= capacity:
                self.rows.append((row_index, cells))
            else:
                self.rows = None

    def layout(self) -> dict:
        filled = sorted(self._filled)
        with_data = sorted(self._with_data)
        return {
            "header": _to_dense_row(self._header),
            "filled": filled,
            "with_data": with_data,
        }


def _scan_sheets(
    workbook: Workbook, sheet_key: str | None
) -> tuple[list[str], dict[int, _SheetScan]]:
    """Return all sheet names, and the scans of the selected sheets keyed by sheet index."""
    sheet_names = []
    selected_sheets = {}
    capacity = _MAX_BLOCK_SIZE
    for index, (name, rows) in enumerate(workbook.sheets()):
        sheet_names.append(name)
        if sheet_key is None or (
            not selected_sheets and name.strip(WHITE_SPACE).lower() == sheet_key
        ):
            selected_sheets[index] = _SheetScan(rows, capacity)
            capacity -= selected_sheets[index].weight
        else:
            deque(rows, maxlen=0)
    return sheet_names, selected_sheets


def _chunk_rows(rows: Iterable[SheetRow]) -> Iterator[tuple[list, int]]:
    """Split rows into blocks, yielding at least one to distinguish empty from missing sheets."""
    block, block_size = [], 0
    for row_index, cells in rows:
        if block_size >= _MAX_BLOCK_SIZE:
            yield block, block_size
            block, block_size = [], 0
        block.append((row_index, _to_dense_row(cells)))
        block_size += _estimate_row_size(cells)
    yield block, block_size


def _to_dense_row(cells: dict[int, str]) -> list[str | None]:
    row = [None] * (max(cells, default=-1) + 1)
    for col_index, text in cells.items():
        row[col_index] = text
    return row


def _estimate_row_size(cells: dict[int, str]) -> int:
    return _CELL_OVERHEAD * (max(cells) + 1) + sum(map(len, cells.values()))
