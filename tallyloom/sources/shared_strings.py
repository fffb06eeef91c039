"""A workbook's shared string table, held in memory at close to its compressed size."""

import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterable
from functools import lru_cache

# Approximate Python memory overhead per string, added to its length to estimate its size.
_STRING_OVERHEAD = 64
# The first strings, which include the names repeated in every row, are stored uncompressed.
_MAX_UNCOMPRESSED_SIZE = 1 << 20
# The rest are compressed in pages small enough to decompress for a single lookup.
_PAGE_SIZE = 1 << 14
_MAX_CACHED_PAGES = 32
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


class SharedStrings:
    """String lookup by index. Access is mostly sequential, so a page is usually decompressed once."""

    def __init__(self, strings: Iterable[str]) -> None:
        self._plain: list[str] = []
        pages: list[bytes] = []
        self._page_ends = array("q")

        page, size, self._count = [], 0, 0
        for self._count, text in enumerate(strings, 1):
            size += len(text) + _STRING_OVERHEAD
            if size <= _MAX_UNCOMPRESSED_SIZE:
                self._plain.append(text)
                continue
            page.append(text.encode())
            if size >= _MAX_UNCOMPRESSED_SIZE + _PAGE_SIZE:
                pages.append(self._close(page))
                page, size = [], _MAX_UNCOMPRESSED_SIZE
        if page:
            pages.append(self._close(page))
        self._open = lru_cache(_MAX_CACHED_PAGES)(
            lambda i: zlib.decompress(pages[i]).split(_SEPARATOR)
        )

    def __getitem__(self, index: int) -> str:
        if not 0 <= index < self._count:
            raise ValueError(f"no such shared string: {index}")
        if index < len(self._plain):
            return self._plain[index]
        page_index = bisect_right(self._page_ends, index)
        return self._open(page_index)[index - self._page_ends[page_index]].decode()

    def _close(self, page: list[bytes]) -> bytes:
        self._page_ends.append(self._count)
        return zlib.compress(_SEPARATOR.join(page), 1)
