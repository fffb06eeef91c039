"""Expected output schemas of the built-in queries."""

INCOME_ROW_SCHEMA = (
    "state string, lg_count int, statutory_allocation bigint, oil_derivation bigint, "
    "exchange_gain_difference bigint, total_ecology_fund bigint, gross_vat_allocation bigint, "
    "others_income bigint, total_gross_amount bigint, year int, month_number int, "
    "month_name string, disbursement_date date, president string, source_file string"
)
