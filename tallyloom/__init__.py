"""Load monthly spreadsheet reports into a single typed, audited table and analyse it."""

from tallyloom.spec import DEDUCTIONS, INCOME, ReportColumn, ReportSpec

__all__ = ["DEDUCTIONS", "INCOME", "ReportColumn", "ReportSpec"]
__version__ = "0.2.0"
