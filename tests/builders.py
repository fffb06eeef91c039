"""Builders for small test tables and workbooks. All names and amounts are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.dates import MONTH_NAMES
from tallyloom.schemas import COMPONENT_COLUMNS, TABLE_SCHEMAS
from tallyloom.sources.files import archive_to_files

TERMS = [("Early", None, date(2023, 5, 1)), ("Late", date(2023, 5, 1), None)]
MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts; ``schema`` is DDL or a ``TABLE_SCHEMAS`` key."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), TABLE_SCHEMAS.get(schema, schema)
    )


def make_files_df(spark: SparkSession, contents: Mapping[str, bytes]) -> DataFrame:
    rows = [(path, None, content) for path, content in contents.items()]
    return archive_to_files(make_df(spark, rows, "report_files"))


def write_data_folder(folder: Path, tables: Mapping[str, Iterable]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_beneficiary(state: str, **overrides) -> dict:
    return {
        "state": state,
        "zone": "North",
        "oil_status": "No",
        "lg_count": 10,
    } | overrides


def make_income_row(
    state: str, disbursement_date: date, gross: int, **overrides
) -> dict:
    """Build a consistent published income row whose gross is all statutory, unless overridden."""
    return {
        "state": state,
        "lg_count": 10,
        **dict.fromkeys(COMPONENT_COLUMNS, 0),
        "statutory_allocation": gross,
        "total_gross_amount": gross,
        "year": disbursement_date.year,
        "month_number": disbursement_date.month,
        "month_name": MONTH_NAMES[disbursement_date.month - 1],
        "disbursement_date": disbursement_date,
        "president": "Early" if disbursement_date < date(2023, 5, 1) else "Late",
        "source_file": "old.xlsx",
    } | overrides


def build_workbook(
    sheets: Sequence[tuple[str, str]], book_settings: str = "", **parts: str
) -> bytes:
    """Build a workbook from (sheet name, row XML) pairs and optional ``styles``/``sharedStrings``.

    Sheet parts are numbered in reverse tab order to simulate a workbook with reordered tabs.
    """

    def build_relationships(targets: Iterable[tuple[str, str]]) -> str:
        items = "".join(
            f'<Relationship Id="id{i}" Type="{RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
            for i, (kind, target) in enumerate(targets)
        )
        return f"<Relationships>{items}</Relationships>"

    def build_xml(tag: str, body: str) -> str:
        return f'<{tag} xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{body}</{tag}>'

    sheet_parts = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    tabs = "".join(
        f'<sheet name={quoteattr(s[0])} r:id="id{i}"/>' for i, s in enumerate(sheets)
    )
    targets = [("worksheet", part) for part in sheet_parts] + [
        (k, f"/xl/{k}.xml") for k in parts
    ]
    root_tags = {"styles": "styleSheet", "sharedStrings": "sst"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", build_relationships([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/_rels/workbook.xml.rels", build_relationships(targets))
        workbook_body = f"{book_settings}<sheets>{tabs}</sheets>"
        archive.writestr("xl/workbook.xml", build_xml("workbook", workbook_body))
        for part, (_, rows) in zip(sheet_parts, sheets):
            archive.writestr(
                f"xl/{part}", build_xml("worksheet", f"<sheetData>{rows}</sheetData>")
            )
        for kind, body in parts.items():
            archive.writestr(f"xl/{kind}.xml", build_xml(root_tags[kind], body))
    return buffer.getvalue()


def workbook(sheets: Mapping[str, Sequence[Sequence[str | None]]]) -> bytes:
    """Build a workbook from a mapping of sheet names to rows of text cells."""

    def build_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return build_workbook(
        [
            (
                name,
                "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in rows),
            )
            for name, rows in sheets.items()
        ]
    )


def build_income_report(*lines: tuple[str, int | str]) -> bytes:
    """Build a workbook whose Income sheet contains only a gross amount for each state."""
    rows = [[state, str(gross)] for state, gross in lines]
    return workbook({"Income": [["Beneficiaries", "Total Gross Amount"], *rows]})
