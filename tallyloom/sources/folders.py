"""Walking folders inside a task, a page of entries at a time."""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import Protocol

from pyarrow import fs

LIST_PAGE_SIZE = 2_000

# How object stores say that something is forbidden.
_ACCESS_DENIED_PATTERN = re.compile(
    "ACCESS_DENIED|PERMISSION_DENIED|AuthorizationPermissionMismatch"
)


class PaginatedStorage(Protocol):
    """Storage that can list a folder bit by bit, as the stores' own clients do.

    PyArrow's file systems can only list one whole. Mounted folders are paged without their help.
    """

    def list_pages(self, path: str) -> Iterable[Iterable[fs.FileInfo]]:
        """A folder's entries. The size and time of a file may be left out."""


def is_permanent_error(error: OSError) -> bool:
    """Whether something is gone or forbidden, so that trying again would not help."""
    gone_or_forbidden = FileNotFoundError | NotADirectoryError | PermissionError
    return isinstance(error, gone_or_forbidden) or bool(
        _ACCESS_DENIED_PATTERN.search(str(error))
    )


def folder_entries(
    storage: fs.FileSystem | PaginatedStorage,
    root: str,
    folder: str,
    to_the_bottom: bool,
) -> Iterator[dict]:
    """What a folder holds, or all the files below it. One that cannot be listed gives an ``error``.

    Just one page per level of the tree is in memory, however many entries a folder has.
    """
    try:
        for info in (
            info
            for page in _iter_listing_pages(storage, f"{root}/{folder}")
            for info in page
        ):
            path = f"{folder}/{info.base_name}"
            if info.type == fs.FileType.File:
                yield _make_file_entry(path, info)
            elif to_the_bottom:
                yield from folder_entries(storage, root, path, to_the_bottom)
            else:
                yield {"source_path": path, "is_folder": True}
    except (FileNotFoundError, NotADirectoryError):
        return
    except OSError as error:
        if not is_permanent_error(error):
            raise
        yield {"source_path": f"{folder}/", "error": f"{type(error).__name__}: {error}"}


def fetch_file_metadata(
    storage: fs.FileSystem, root: str, entries: Iterable[dict]
) -> Iterator[dict]:
    """Ask for the size and time of the files that were listed by name alone.

    That costs a request per file, so it is best done once the names are dealt out among tasks. A
    name that is gone by then, or is no ordinary file, drops out. A forbidden one stays as it is.
    """
    for entry in entries:
        if entry.get("error") or entry.get("size_bytes") is not None:
            yield entry
            continue
        try:
            info = storage.get_file_info(f"{root}/{entry['source_path']}")
        except OSError as error:
            if not is_permanent_error(error):
                raise
            yield entry
        else:
            if info.type == fs.FileType.File:
                yield _make_file_entry(entry["source_path"], info)


def _make_file_entry(path: str, info: fs.FileInfo) -> dict:
    return {"source_path": path, "modified_at": info.mtime, "size_bytes": info.size}


def _iter_listing_pages(
    storage: fs.FileSystem | PaginatedStorage, path: str
) -> Iterator[Iterable[fs.FileInfo]]:
    if hasattr(storage, "list_pages"):
        yield from storage.list_pages(path)
    elif isinstance(storage, fs.LocalFileSystem):
        kinds = {True: fs.FileType.Directory, False: fs.FileType.File}
        with os.scandir(path) as entries:
            named = (
                fs.FileInfo(entry.path, kinds[entry.is_dir()]) for entry in entries
            )
            yield from batched(named, LIST_PAGE_SIZE)
    else:
        yield storage.get_file_info(fs.FileSelector(path, allow_not_found=True))
