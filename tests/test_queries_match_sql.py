"""Check that every query with reference SQL matches its column names, types and rows."""

import sys

import pytest

from straphanger import queries
from straphanger.session import action_pool
from tests.support import assert_matches_sql

QUERIES = queries.get_query_registry()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one alone leaves cores idle on small tables."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL_BY_QUERY[name], data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with action_pool(spark, 4) as submit:
        yield {
            (case["name"], case["tables"]): submit(
                compare, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
