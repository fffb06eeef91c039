"""Data quality queries that detect gaps, duplicates and invalid values in the published table."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.quality import coverage, figures
from tallyloom.queries.fragments import CELLS_SQL, COMPONENT_SUM, label
from tallyloom.schemas import AMOUNT_COLUMNS
from tallyloom.sources.tables import read_table, read_tables

_EXPECTED_CELLS_SQL = """
SELECT state, office,
       unnest(range(DATE '2020-01-01', DATE '2024-08-01', INTERVAL 1 MONTH))::DATE
           AS disbursement_date
FROM beneficiaries
"""


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose gross differs from the sum of their six components beyond the tolerance."""
    return figures.reconcile_totals(read_table(spark, data_dir, "monthly_income"))


RECONCILE_TOTALS_SQL = f"""
SELECT state, disbursement_date, source_file, total_gross_amount,
       ({COMPONENT_SUM})::DECIMAL(38, 0) AS component_sum,
       total_gross_amount - component_sum AS difference
FROM monthly_income WHERE abs(difference) > 5
"""


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected state-months missing from the table, with each gap's start and length."""
    return coverage.missing_cells(
        *read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    )


MISSING_CELLS_SQL = f"""
WITH missing AS (
    SELECT state, disbursement_date,
           datediff('month', DATE '2020-01-01', disbursement_date)
               - row_number() OVER (PARTITION BY state ORDER BY disbursement_date) AS run
    FROM ({_EXPECTED_CELLS_SQL}) ANTI JOIN monthly_income USING (state, disbursement_date)
)
SELECT state, disbursement_date, min(disbursement_date) OVER gap AS gap_start,
       (count(*) OVER gap)::INT AS gap_months
FROM missing WINDOW gap AS (PARTITION BY state, run)
"""


def dimension_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published rows that are inconsistent with the beneficiaries table."""
    tables = read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    return figures.dimension_violations(*tables)


DIMENSION_VIOLATIONS_SQL = """
SELECT state, disbursement_date, source_file, 'unlisted_state' AS rule,
       NULL::BIGINT AS found, NULL::BIGINT AS expected
FROM monthly_income ANTI JOIN beneficiaries USING (state)
UNION ALL
SELECT state, disbursement_date, source_file, 'lg_count', paid.lg_count, listed.lg_count
FROM monthly_income paid JOIN beneficiaries listed USING (state)
WHERE paid.lg_count <> listed.lg_count
UNION ALL
SELECT state, disbursement_date, source_file, 'oil_derivation', oil_derivation, 0
FROM monthly_income JOIN beneficiaries USING (state)
WHERE oil_derivation <> 0 AND oil_status = 'No'
"""


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate state-months and their source files."""
    return coverage.duplicate_cells(read_table(spark, data_dir, "monthly_income"))


DUPLICATE_CELLS_SQL = """
SELECT state, disbursement_date, source_file, count(*) AS file_rows,
       sum(total_gross_amount)::DECIMAL(38, 0) AS file_gross,
       (sum(count(*)) OVER cell)::BIGINT AS cell_rows, count(*) OVER cell AS cell_files
FROM monthly_income GROUP BY state, disbursement_date, source_file
WINDOW cell AS (PARTITION BY state, disbursement_date)
QUALIFY cell_rows > 1
"""


def short_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which an office's report has too few states, and the files to inspect."""
    return coverage.short_months(
        *read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    )


SHORT_MONTHS_SQL = f"""
SELECT office, disbursement_date, count(DISTINCT state) AS states_expected,
       count(DISTINCT state) FILTER (source_file IS NOT NULL) AS states_found,
       list_sort(list_distinct(list(source_file))) AS source_files
FROM ({_EXPECTED_CELLS_SQL}) LEFT JOIN monthly_income USING (state, disbursement_date)
WHERE office IS NOT NULL
GROUP BY office, disbursement_date HAVING states_found < states_expected
"""


def flag_unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag state-months that are outliers against the median of the state's surrounding months."""
    return figures.flag_unusual_payments(read_table(spark, data_dir, "monthly_income"))


FLAG_UNUSUAL_PAYMENTS_SQL = f"""
WITH cells AS ({CELLS_SQL})
SELECT cell.*, count(*)::INT AS neighbours, median(other.gross::DOUBLE) AS typical,
       if(cell.gross > typical, 'high', 'low') AS direction
FROM cells cell JOIN cells other
  ON cell.state = other.state
 AND abs(datediff('month', cell.disbursement_date, other.disbursement_date)) BETWEEN 1 AND 6
GROUP BY cell.state, cell.disbursement_date, cell.gross
HAVING neighbours >= 3 AND typical > 0 AND (cell.gross > 3 * typical OR 3 * cell.gross < typical)
"""


def check_discrepancy_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-reported discrepancies in individual amounts against the published table."""
    tables = read_tables(spark, data_dir, "discrepancy_tickets", "monthly_income")
    return figures.check_discrepancy_tickets(*tables)


CHECK_DISCREPANCY_TICKETS_SQL = f"""
WITH tickets AS (
    SELECT *, coalesce(measure IN {AMOUNT_COLUMNS}, false) AND source_file IS NOT NULL
              AND beneficiary IS NOT NULL AND report_month IS NOT NULL
              AND expected_amount IS NOT NULL AND seen_amount IS NOT NULL AS complete
    FROM discrepancy_tickets
), matches AS (
    SELECT tickets.*,
           CASE measure {" ".join(f"WHEN '{name}' THEN {name}" for name in AMOUNT_COLUMNS)} END AS amount
    FROM tickets LEFT JOIN monthly_income paid
      ON complete AND paid.source_file = tickets.source_file
     AND disbursement_date = date_trunc('month', report_month)
     AND upper(state) = {label("beneficiary")}
)
SELECT ticket_id, count(amount) AS matching_rows,
       CASE WHEN NOT complete THEN 'incomplete'
            WHEN count(amount) = 0 THEN 'not_found'
            WHEN bool_or(amount = expected_amount) THEN 'resolved'
            WHEN bool_or(amount = seen_amount) THEN 'confirmed'
            ELSE 'differs' END AS verdict
FROM matches GROUP BY ticket_id, complete
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 published values per month."""
    return figures.audit_sample(read_table(spark, data_dir, "monthly_income"))
