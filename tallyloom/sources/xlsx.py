"""Extract cell text from an ECMA-376 (XLSX) workbook. All other report parsing is done in Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, fromstring, iterparse

from tallyloom.sources.shared_strings import SharedStrings

# A row index, and the text of the row's non-empty cells keyed by column index. Both are zero-based.
SheetRow = tuple[int, dict[int, str]]

# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_CODE = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MAX_COLUMNS = 16_384
# Parsing a full tree is about twice as fast as streaming, but uses many times the part's size in
# memory.
_MAX_IN_MEMORY_PART_BYTES = 1 << 20


class Workbook:
    """An XLSX reader. A corrupt workbook raises either on open or while its sheets are read."""

    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        if "[Content_Types].xml" in self._zip.namelist():
            self._parse("[Content_Types].xml")
        main_part = dict(self._relationships("").values())["officeDocument"]
        self._book = self._parse(main_part)
        if not self._book.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        self._ns = self._book.tag.removesuffix("workbook")
        self._value_tag = f"{self._ns}v"
        self._parts = self._relationships(main_part)
        parts_by_type = dict(self._parts.values())
        self._strings = self._read_strings(parts_by_type.get("sharedStrings"))
        self._date_styles = self._read_date_styles(parts_by_type.get("styles"))
        properties = self._book.find(f"{self._ns}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def sheets(self) -> Iterator[tuple[str, Iterator[SheetRow]]]:
        """Yield each sheet's name and an iterator over its non-empty rows, in tab order."""
        for sheet in self._book.iter(f"{self._ns}sheet"):
            rel_id = [value for key, value in sheet.items() if key.endswith("}id")][0]
            yield sheet.attrib["name"], self._read_rows(self._parts[rel_id][1])

    def _parse(self, part: str) -> Element:
        return fromstring(self._zip.read(part))

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        """Yield a part's elements with the given name. In large parts, each is freed after use."""
        tag = self._ns + name
        if self._zip.getinfo(part).file_size <= _MAX_IN_MEMORY_PART_BYTES:
            yield from self._parse(part).iter(tag)
            return
        ancestors, current_match = [], None
        with self._zip.open(part) as source:
            for event, element in iterparse(source, ("start", "end")):
                if current_match is not None and element is not current_match:
                    continue
                if event == "start":
                    ancestors.append(element)
                    current_match = element if element.tag == tag else None
                    continue
                if ancestors.pop() is current_match:
                    yield element
                    current_match = None
                if ancestors:
                    ancestors[-1].remove(element)

    def _relationships(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to the relationship type and target zip member."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _read_strings(self, part: str | None) -> SharedStrings:
        return SharedStrings(
            map(self._text, self._elements(part, "si") if part else ())
        )

    def _read_date_styles(self, part: str | None) -> set[str]:
        if not part:
            return set()
        styles, ns = self._parse(part), self._ns
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
            format_code = _FORMAT_LITERAL.sub("", custom_format.attrib["formatCode"])
            is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                _DATE_CODE.search(format_code)
            )
        return {
            str(index)
            for index, style in enumerate(styles.iterfind(f"{ns}cellXfs/{ns}xf"))
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _read_rows(self, part: str) -> Iterator[SheetRow]:
        row_index = -1
        for row in self._elements(part, "row"):
            row_index = int(row.get("r", row_index + 2)) - 1
            if not 0 <= row_index < 2**31:
                raise ValueError(f"no such row: {row.get('r')}")
            cells, col_index = {}, -1
            for cell in row.findall(f"{self._ns}c"):
                cell_ref = cell.get("r")
                col_index = _column_index(cell_ref) if cell_ref else col_index + 1
                if value := self._value(cell):
                    cells[col_index] = value
            if cells:
                yield row_index, cells

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(f"{self._ns}is")
            return None if item is None else self._text(item)
        raw_value = cell.findtext(self._value_tag)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n":
            return (
                self._date(float(raw_value))
                if cell.get("s", "0") in self._date_styles
                else raw_value
            )
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return f"{datetime.fromisoformat(raw_value):%Y-%m-%d %H:%M:%S}"
        return raw_value

    def _text(self, item: Element) -> str:
        """Return an item's plain text or concatenated rich text runs, excluding phonetic runs."""
        tag = f"{self._ns}t"
        text = item.findtext(tag, "")
        for run in item.findall(f"{self._ns}r"):
            text += run.findtext(tag, "")
        if "_x" in text:
            text = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        return text

    def _date(self, serial: float) -> str | None:
        """Convert a serial date to a timestamp string.

        Out-of-range values display as errors in a spreadsheet, so they return None.
        """
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel treats 1900 as a leap year, which shifts dates after February 1900 by one day.
            epoch = datetime(1899, 12, 31 if serial < 60 else 30)
        try:
            return str(epoch + timedelta(seconds=round(serial * 86_400)))
        except (OverflowError, ValueError):
            return None


def _column_index(cell_ref: str) -> int:
    col_number = 0
    for letter in cell_ref.rstrip(digits).upper():
        col_number = col_number * 26 + ascii_uppercase.index(letter) + 1
    if not 0 < col_number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {cell_ref}")
    return col_number - 1
