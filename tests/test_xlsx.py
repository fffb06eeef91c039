"""Tests for XLSX parsing using hand-written workbook XML. All corrupt files are synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from tallyloom.sources import workbooks
from tallyloom.sources.shared_strings import SharedStrings
from tallyloom.sources.workbooks import read_sheet_blocks, scan_workbooks
from tallyloom.sources.xlsx import Workbook
from tests.builders import make_files_df, build_workbook, build_income_report, workbook
from tests.compare import collect_sorted_rows

STYLES_XML = """
<numFmts>
  <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
  <numFmt numFmtId="165" formatCode="[Red]#,##0 &quot;days&quot;\\m"/>
</numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="4"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""
SHARED_STRINGS_XML = """
<si><t xml:space="preserve"> a &amp; b </t></si>
<si><r><rPr><b/></rPr><t>Akwa </t></r><r><t>Ibom</t></r><rPh><t>hint</t></rPh></si>
<si><t/></si>
"""


def read_sheets(content):
    return [
        (
            name,
            [
                (row_index, list(map(cells.get, range(max(cells) + 1))))
                for row_index, cells in rows
            ],
        )
        for name, rows in Workbook(content).sheets()
    ]


def read_single_sheet(rows_xml, **options):
    ((_, rows),) = read_sheets(build_workbook([("Sheet", rows_xml)], **options))
    return rows


@pytest.mark.parametrize(
    "cell, text",
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "Akwa Ibom"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>b_x000D_</t></r></is></c>', "ab\r"),
        ('<c t="inlineStr"><is><t>_x005F_x000D_</t></is></c>', "_x000D_"),
        ("<c><v>1.50E+09</v></c>", "1.50E+09"),
        ("<c><f>A1+1</f><v>0</v></c>", "0"),
        ("<c><f>A1+1</f></c>", None),
        ('<c t="str"><f>A1</f><v>text</v></c>', "text"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#REF!</v></c>', None),
        ('<c s="1"><v>44259</v></c>', "2021-03-04 00:00:00"),
        ('<c s="2"><v>44259.75</v></c>', "2021-03-04 18:00:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="1"><v>4000000000</v></c>', None),
        ('<c s="3"><v>44259</v></c>', "44259"),
        ('<c s="1" t="s"><v>1</v></c>', "Akwa Ibom"),
        ('<c t="d"><v>2021-03-04T05:06:07Z</v></c>', "2021-03-04 05:06:07"),
        ('<c s="1"/>', None),
    ],
)
def test_decodes_cell_types(cell, text):
    rows = read_single_sheet(
        f"<row>{cell}<c><v>9</v></c></row>",
        styles=STYLES_XML,
        sharedStrings=SHARED_STRINGS_XML,
    )
    assert rows == [(0, [text, "9"])]


@pytest.mark.parametrize("number", [-1, 3])
def test_rejects_out_of_range_shared_string_index(number):
    with pytest.raises(ValueError, match="no such shared string"):
        read_single_sheet(
            f'<row><c t="s"><v>{number}</v></c></row>', sharedStrings=SHARED_STRINGS_XML
        )


def test_supports_1904_date_system():
    settings = '<workbookPr date1904="1"/>'
    rows = read_single_sheet(
        '<row><c s="1"><v>1</v></c></row>', styles=STYLES_XML, book_settings=settings
    )
    assert rows == [(0, ["1904-01-02 00:00:00"])]


def test_preserves_row_and_cell_positions_with_or_without_references():
    rows = read_single_sheet(
        '<row/><row><c r="B2"><v>1</v></c><c><v>2</v></c><c/></row>'
        '<row r="9"><c r="AA9"><v>3</v></c></row><row><c><v>4</v></c></row>'
    )
    assert rows == [(1, [None, "1", "2"]), (8, [None] * 26 + ["3"]), (9, ["4"])]


def test_streams_all_rows_of_large_sheet():
    rows = [[str(row_index), "a long note " * 100] for row_index in range(5000)]
    assert read_sheets(workbook({"big": rows})) == [("big", list(enumerate(rows)))]


@pytest.mark.parametrize(
    "row, rows, cells",
    [
        ('<row><c r="XFD1"><v>1</v></c></row>', 1_000, 16_384),
        (f'<row><c t="str"><v>{"note " * 400}</v></c></row>', 30_000, 1),
    ],
    ids=["wide and sparse", "long"],
)
def test_reads_60mb_sheet_with_peak_memory_under_6mb(row, rows, cells):
    content = build_workbook([("Other", row * rows), ("Income", row * rows)])
    batch = pa.RecordBatch.from_pylist(
        [{"source_path": "x", "content": content, "base": None}]
    )
    tracemalloc.start()
    try:
        blocks = (
            output_batch["rows"].flatten()
            for output_batch in workbooks._decode_files("income", [batch])
        )
        total_cells = sum(len(block.field("cells").flatten()) for block in blocks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_cells == rows * cells
    assert peak_bytes < 6_000_000


def test_reads_60mb_of_distinct_shared_strings_with_peak_memory_under_6mb():
    def make_text(index):
        return f"{index} é{' note' * 400}"

    strings_xml = "".join(
        f"<si><t>{make_text(index)}</t></si>" for index in range(30_000)
    )
    rows_xml = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in range(30_000)
    )
    content = build_workbook([("Income", rows_xml)], sharedStrings=strings_xml)
    tracemalloc.start()
    try:
        ((_, sheet),) = Workbook(content).sheets()
        match_count = sum(cells == {0: make_text(index)} for index, cells in sheet)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == 30_000
    assert peak_bytes < 6_000_000


def test_shared_strings_support_random_access():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a\0ÿ😀", k=rng.choice([0, 1, 9, 90])))
        for _ in range(30_000)
    ]
    texts[20_000] = "long" * 100_000
    table = SharedStrings(iter(texts))
    assert all(
        table[index] == texts[index] for index in rng.sample(range(30_000), 30_000)
    )
    for index in (-1, 30_000):
        with pytest.raises(ValueError, match="no such shared string"):
            assert table[index]


def test_returns_sheets_in_tab_order():
    sheets = read_sheets(workbook({"z ": [["1"]], "empty": [], "a & b": [["3"]]}))
    assert sheets == [("z ", [(0, ["1"])]), ("empty", []), ("a & b", [(0, ["3"])])]


def test_corrupt_file_yields_only_error_row_without_affecting_other_files(spark):
    valid_content = build_income_report(("Abia", 1))
    corrupt_files = {
        "empty": b"",
        "cut short": valid_content[:-30],
        "web page": b"<html></html>",
        "broken last sheet": build_workbook(
            [("Income", "<row><c><v>1</v></c></row>"), ("x", "<row>")]
        ),
        "broken far down": build_workbook(
            [("Income", '<row><c r="ZZ1"><v>1</v></c></row>' * 999 + "<")]
        ),
        "unknown string": build_workbook(
            [("Income", '<row><c t="s"><v>5</v></c></row>')]
        ),
        "impossible row": build_workbook(
            [("Income", '<row r="99999999999"><c><v>1</v></c></row>')]
        ),
    }
    scanned_df = scan_workbooks(
        make_files_df(spark, {"good": valid_content, **corrupt_files})
    )
    results = collect_sorted_rows(
        scanned_df.selectExpr("source_path", "row_index", "error IS NOT NULL")
    )
    assert set(results) == {("good", 0, False), ("good", 1, False)} | {
        (name, None, True) for name in corrupt_files
    }


def test_splits_long_sheet_into_blocks_with_full_layout_metadata(spark):
    rows = [["a", "b", "c"], *[["x" * 500, "n/a"]] * 4500, [None, None, "late"]]
    files_df = make_files_df(
        spark, {"long": workbook({"Other": [["x"]], " INCOME": rows})}
    )
    blocks = read_sheet_blocks(files_df, "income").collect()
    assert len(blocks) > 1
    assert [row.row_index for block in blocks for row in block.rows] == list(
        range(len(rows))
    )
    assert all(
        (block.sheet_index, block.header, block.with_data) == (1, rows[0], [0, 2])
        for block in blocks
    )
    assert all(block.filled == [0, 1, 2] for block in blocks)
