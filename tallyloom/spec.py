"""Report specifications: the sheet, columns and years to load for each report type."""

from dataclasses import dataclass

PERIOD_SCHEMA = {
    "year": "int",
    "month_number": "int",
    "month_name": "string",
    "disbursement_date": "date",
    "president": "string",
    "source_file": "string",
}


@dataclass(frozen=True)
class ReportColumn:
    """A mapping from an expected sheet header to an output column."""

    header: str
    name: str
    dtype: str = "bigint"


@dataclass(frozen=True)
class ReportSpec:
    """Configuration for loading one report type. Derive variants with ``dataclasses.replace``.

    Attributes:
        sheet: Name of the sheet to read, ignoring case and surrounding whitespace.
        measures: The numeric columns. Order matters: if two of them match the same header, the
            later one takes precedence.
        key_header: Header of the state name column.
        years: The year directories to load.
        strip_extension: Also match a month directly before the file extension, as in
            ``2020 April.xlsx``.
        keep_signs: Parse ``-500`` as a negative number instead of treating every dash as a zero.
        repair_names: Accept a name that is one typo away from exactly one listed state.
        total: Name of the measure that holds the row total. Defaults to the last measure.
    """

    sheet: str
    measures: tuple[ReportColumn, ...]
    key_header: str = "Beneficiaries"
    years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)
    strip_extension: bool = False
    keep_signs: bool = False
    repair_names: bool = False
    total: str = ""

    def __post_init__(self) -> None:
        names = [*self.names, *PERIOD_SCHEMA]
        if len(set(names)) < len(names) or not all(
            name.isidentifier() for name in names
        ):
            raise ValueError(f"column names must be distinct identifiers: {names}")
        if self.measures and not self.total:
            object.__setattr__(self, "total", self.measure_names[-1])
        if self.total not in self.measure_names:
            raise ValueError(f"the total {self.total!r} is not one of the measures")
        if not self.years or not all(1000 <= year <= 9999 for year in self.years):
            raise ValueError(
                f"years must be one or more four-digit numbers: {self.years}"
            )

    @property
    def columns(self) -> tuple[ReportColumn, ...]:
        """The state column followed by the measures."""
        return (ReportColumn(self.key_header, "state", "string"), *self.measures)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def measure_names(self) -> list[str]:
        return [column.name for column in self.measures]

    @property
    def sheet_key(self) -> str:
        """The normalized sheet name used for matching."""
        return self.sheet.strip().lower()

    @property
    def table_columns(self) -> list[str]:
        """Column names of the target table for this report type."""
        return [*self.names, *PERIOD_SCHEMA]

    @property
    def table_schema(self) -> str:
        types = {column.name: column.dtype for column in self.columns} | PERIOD_SCHEMA
        return ", ".join(f"{name} {dtype}" for name, dtype in types.items())

    @property
    def traced_columns(self) -> list[str]:
        """The lineage columns (source file and sheet row) followed by the table columns."""
        return ["source_path", "row_index", *self.table_columns]

    @property
    def traced_schema(self) -> str:
        return f"source_path string, row_index int, {self.table_schema}"


# Specs for the two sheets of a monthly report, with headers in the order they appear in the sheet.
INCOME = ReportSpec(
    sheet="Income",
    measures=(
        ReportColumn("LGs", "lg_count", "int"),
        ReportColumn("Statutory Allocation", "statutory_allocation"),
        ReportColumn("Oil Derivation", "oil_derivation"),
        ReportColumn("Exchange Gain Difference", "exchange_gain_difference"),
        ReportColumn("Total Ecology Fund", "total_ecology_fund"),
        ReportColumn("Gross VAT Allocation", "gross_vat_allocation"),
        ReportColumn("Others Income", "others_income"),
        ReportColumn("Total Gross Amount", "total_gross_amount"),
    ),
)
DEDUCTIONS = ReportSpec(
    sheet="Deduction",
    measures=(
        ReportColumn("Refunds", "refunds"),
        ReportColumn("External Debt", "external_debt"),
        ReportColumn("Contractor Debt", "contractor_debt"),
        ReportColumn("Legacy Loans", "legacy_loans"),
        ReportColumn("Total Deductions", "total_deductions"),
    ),
)
