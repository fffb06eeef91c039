"""Queries that compare states, zones and revenue types."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.analytics import breakdowns, rankings
from tallyloom.queries.fragments import CELLS_SQL, COMPONENT_LIST
from tallyloom.sources.tables import read_table, read_tables

_UNPIVOT_REVENUE_TYPES = (
    f"monthly_income UNPIVOT (amount FOR revenue_type IN ({COMPONENT_LIST}))"
)


def derivation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states that receive oil derivation by the total amount received."""
    return rankings.derivation_ranking(read_table(spark, data_dir, "monthly_income"))


DERIVATION_RANKING_SQL = """
WITH states AS (
    SELECT state, sum(oil_derivation) AS paid, sum(total_gross_amount) AS gross,
           count(DISTINCT disbursement_date) FILTER (oil_derivation <> 0) AS months_paid
    FROM monthly_income GROUP BY state HAVING paid > 0
)
SELECT state, paid::DECIMAL(38, 0) AS derivation,
       rank() OVER (ORDER BY paid DESC) AS derivation_rank, paid / sum(paid) OVER () AS pool_share,
       paid / nullif(gross, 0) AS share_of_gross, months_paid
FROM states
"""


def neutral_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank oil and non-oil states by statutory plus VAT income, alongside their gross rank."""
    return rankings.neutral_allocation(read_table(spark, data_dir, "monthly_income"))


NEUTRAL_ALLOCATION_SQL = """
WITH states AS (
    SELECT state,
           (sum(statutory_allocation) + sum(gross_vat_allocation))::DECIMAL(38, 0) AS neutral,
           sum(total_gross_amount)::DECIMAL(38, 0) AS gross
    FROM monthly_income GROUP BY state
)
SELECT *, rank() OVER (ORDER BY neutral DESC) AS neutral_rank,
       rank() OVER (ORDER BY gross DESC) AS gross_rank, neutral_rank - gross_rank AS rank_shift
FROM states
"""


def monthly_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by gross in each month, with pool share and month-over-month rank change."""
    return rankings.rank_states_by_month(read_table(spark, data_dir, "monthly_income"))


MONTHLY_LEAGUE_TABLE_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY disbursement_date ORDER BY gross DESC) AS month_rank,
           gross::DOUBLE / nullif(sum(gross) OVER (PARTITION BY disbursement_date), 0) AS pool_share
    FROM ({CELLS_SQL})
)
SELECT this.*, earlier.month_rank - this.month_rank AS places_gained
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.state = this.state
 AND earlier.disbursement_date = this.disbursement_date - INTERVAL 1 MONTH
"""


def allocation_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Gini coefficient across states for gross and statutory plus VAT income."""
    return rankings.compute_allocation_inequality(
        read_table(spark, data_dir, "monthly_income")
    )


ALLOCATION_INEQUALITY_SQL = """
WITH amounts AS (
    SELECT year, sum(total_gross_amount) AS gross,
           sum(statutory_allocation) + sum(gross_vat_allocation) AS neutral
    FROM monthly_income GROUP BY state, year
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY year, measure ORDER BY amount) AS place
    FROM amounts UNPIVOT (amount FOR measure IN (gross, neutral))
)
SELECT year, measure, count(*) AS states, sum(amount)::DECIMAL(38, 0) AS total,
       (2 * sum(place * amount) - (states + 1) * sum(amount)) / nullif(states * sum(amount), 0)
           AS gini
FROM ordered GROUP BY year, measure
"""


def per_unit_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gross allocation per local government and per capita."""
    tables = read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    return rankings.per_unit_allocation(*tables)


PER_UNIT_ALLOCATION_SQL = """
SELECT state, disbursement_date, source_file, paid.lg_count, total_gross_amount,
       CASE WHEN paid.lg_count > 0 THEN total_gross_amount / paid.lg_count END AS gross_per_lg,
       CASE WHEN population > 0 THEN total_gross_amount / population END AS gross_per_person
FROM monthly_income paid LEFT JOIN beneficiaries USING (state)
"""


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by state, administration and revenue type, with all cube subtotals."""
    return breakdowns.revenue_breakdown(read_table(spark, data_dir, "monthly_income"))


REVENUE_BREAKDOWN_SQL = f"""
SELECT grouping(state, president, revenue_type)::INT AS level, state, president, revenue_type,
       sum(amount)::DECIMAL(38, 0) AS amount
FROM {_UNPIVOT_REVENUE_TYPES}
GROUP BY CUBE (state, president, revenue_type) HAVING count(*) > 0
"""


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up allocations by state, zone and overall, with each row's share of its parent level."""
    return breakdowns.rollup_by_zone(
        *read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    )


ZONE_ROLLUP_SQL = """
WITH by_state AS (
    SELECT coalesce(zone, 'Unassigned') AS zone, state, 1::BIGINT AS states,
           sum(total_gross_amount)::DECIMAL(38, 0) AS gross,
           sum(oil_derivation)::DECIMAL(38, 0) AS derivation
    FROM monthly_income LEFT JOIN beneficiaries USING (state) GROUP BY ALL
), by_zone AS (
    SELECT zone, NULL, count(*), sum(gross) AS gross, sum(derivation) FROM by_state GROUP BY zone
)
SELECT 'state' AS level, *, gross::DOUBLE / nullif(sum(gross) OVER (PARTITION BY zone), 0) AS share
FROM by_state
UNION ALL
SELECT 'zone', *, gross::DOUBLE / nullif(sum(gross) OVER (), 0) FROM by_zone
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(gross), sum(derivation), NULL
FROM by_state HAVING count(*) > 0
"""


def reform_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue increase after the June 2023 reform by oil status and revenue type."""
    tables = read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    return breakdowns.compute_reform_impact(*tables)


REFORM_IMPACT_SQL = f"""
WITH spans AS (
    SELECT coalesce(oil_status, 'Unlisted') AS oil_status, revenue_type,
           sum(if(disbursement_date < '2023-06-01', amount, 0))::DECIMAL(38, 0) AS amount_before,
           sum(if(disbursement_date < '2023-06-01', 0, amount))::DECIMAL(38, 0) AS amount_after
    FROM (FROM {_UNPIVOT_REVENUE_TYPES}) LEFT JOIN beneficiaries USING (state)
    WHERE disbursement_date BETWEEN '2022-06-01' AND '2024-05-01' GROUP BY ALL
)
SELECT *, amount_after - amount_before AS increase,
       increase::DOUBLE / nullif(amount_before, 0) AS growth,
       increase::DOUBLE / nullif(sum(increase) OVER (PARTITION BY oil_status), 0)
           AS share_of_increase
FROM spans
"""


def split_vat_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each state's monthly VAT into equal (50%), population (30%) and derivation parts."""
    tables = read_tables(spark, data_dir, "monthly_income", "beneficiaries")
    return breakdowns.split_vat_pool(*tables)


SPLIT_VAT_POOL_SQL = """
WITH cells AS (
    SELECT state, disbursement_date, population, sum(gross_vat_allocation) AS amount
    FROM monthly_income JOIN beneficiaries USING (state)
    WHERE population > 0 GROUP BY ALL HAVING amount > 0
), pools AS (
    SELECT *, (sum(amount) OVER monthly)::DOUBLE AS pool, count(*) OVER monthly AS states,
           sum(population) OVER monthly AS people
    FROM cells WINDOW monthly AS (PARTITION BY disbursement_date)
)
SELECT state, disbursement_date, amount::DECIMAL(38, 0) AS vat, 0.5 * pool / states AS equal_part,
       0.3 * pool * population / people AS population_part,
       amount - equal_part - population_part AS derivation_part,
       derivation_part / (0.2 * pool) AS derivation_share
FROM pools
"""
