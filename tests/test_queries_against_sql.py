"""Compare each built-in query that has a SQL equivalent against DuckDB on the shared tables."""

import pytest

from tests.support import assert_matches_sql, data_dir, get_physical_plan
from tidings.plans import sql
from tidings.plans.registry import named_queries

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if sql.has_statement(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    result = QUERIES_WITH_SQL[name](spark, input_dir)
    assert_matches_sql(result, sql.load_statement(name), input_dir)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in get_physical_plan(result)
