"""Table schemas and the income column groups used by the analytics."""

from tallyloom.spec import INCOME

# The six revenue components that should sum to the gross amount.
COMPONENT_COLUMNS = (
    "statutory_allocation",
    "oil_derivation",
    "exchange_gain_difference",
    "total_ecology_fund",
    "gross_vat_allocation",
    "others_income",
)
GROSS_COLUMN = INCOME.total
AMOUNT_COLUMNS = (*COMPONENT_COLUMNS, GROSS_COLUMN)

# Income components that do not depend on whether a state produces oil.
NEUTRAL_INCOME_COLUMNS = ("statutory_allocation", "gross_vat_allocation")

# The intended grain of the income table. Uniqueness is not enforced, so duplicate keys can occur.
CELL_KEY = ("state", "disbursement_date")

TABLE_SCHEMAS = {
    "report_files": "source_path string, modified_at timestamp_ntz, content binary",
    "sheet_rows": (
        "source_path string, modified_at timestamp_ntz, sheet_index int, sheet_name string, "
        "row_index int, cells array<string>"
    ),
    "monthly_income": INCOME.table_schema,
    "beneficiaries": (
        "state string, zone string, oil_status string, lg_count int, office string, "
        "population bigint, land_area_km2 double"
    ),
    "annual_history": "entry_id bigint, beneficiary string, year int, amount bigint",
    "discrepancy_tickets": (
        "ticket_id bigint, opened_at timestamp_ntz, source_file string, beneficiary string, "
        "report_month date, measure string, expected_amount bigint, seen_amount bigint, note string"
    ),
    "administrations": "president string, valid_from date, valid_to date",
    "price_index": "index_month date, cpi decimal(12,4), published_at timestamp_ntz",
    "exchange_rates": "effective_date date, rate decimal(12,4), published_at timestamp_ntz",
    "holidays": "holiday_date date, holiday_name string",
}
