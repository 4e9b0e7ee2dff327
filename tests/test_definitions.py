"""Tests that each query with an SQL definition returns the same result as that definition."""

import pytest

from signalbox.catalog import get_named_queries
from signalbox.definitions import get_sql_definition
from tests.support import assert_tables_equal, evaluate, started_together

QUERIES_WITH_DEFINITIONS = {
    name: query
    for name, query in get_named_queries().items()
    if get_sql_definition(query)
}
CASES = [
    (name, dataset)
    for dataset in ("odd", "sample")
    for name in QUERIES_WITH_DEFINITIONS
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_data, small_data):
    def assert_matches_definition(case):
        name, dataset = case
        data_dir = odd_data if dataset == "odd" else small_data
        query = QUERIES_WITH_DEFINITIONS[name]
        assert_tables_equal(
            query(spark, data_dir), evaluate(get_sql_definition(query), data_dir)
        )

    with started_together(request, "case", assert_matches_definition) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(comparisons, case):
    comparisons[case].result()
