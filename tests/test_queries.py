"""Test each built-in query against its reference SQL on sample, edge-case and empty tables."""

import pytest

from tallyloom.queries.catalog import all_queries, sql_of
from tests.compare import assert_matches_sql, connect

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    expected = assert_matches_sql(
        query(spark, data_dir), connect(data_dir), sql_of(query)
    )
    assert expected, "the comparison proves little without any row"


@pytest.mark.parametrize(
    "name, order",
    [
        ("yearly_summary", ["year"]),
        ("distinct_entities", ["state"]),
        ("entity_coverage", ["state"]),
        ("top_entities", ["position"]),
        ("sort_fact", ["disbursement_date", "state"]),
    ],
)
def test_sorted_queries_use_code_point_order(spark, odd_dir, name, order):
    sort_keys = [
        [row[column] for column in order]
        for row in QUERIES[name](spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
