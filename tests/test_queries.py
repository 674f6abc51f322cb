"""Every query with reference SQL returns the same schema and rows as that SQL."""

import re

import pytest

from tests.comparing import assert_same_result, get_physical_plan, run_sql, stored_plans
from wickwork.queries.catalog import all_queries

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# These queries report on every (strategy, symbol) pair, so they cross join the two key sets.
GRID_SEARCH_QUERIES = ("sweep_statistics", "overfitting_probability")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_and_avoids_slow_operators(spark, small_data, name):
    with stored_plans() as plans:
        result = QUERIES_WITH_SQL[name].run(spark, small_data)
    all_plans = "".join([*plans, get_physical_plan(result)])
    expected = run_sql(QUERIES_WITH_SQL[name].sql, small_data)
    assert expected.num_rows > 0
    assert_same_result(result, expected)
    slow_nodes = re.findall(
        rf"^\(\d+\) ({'|'.join(SLOW_OPERATORS)})", all_plans, re.MULTILINE
    )
    assert slow_nodes == (
        ["BroadcastNestedLoopJoin"] if name in GRID_SEARCH_QUERIES else []
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_table_code_path_matches_sql_on_edge_cases(
    spark, awkward_data, as_if_large, name
):
    query = QUERIES_WITH_SQL[name]
    assert_same_result(query.run(spark, awkward_data), run_sql(query.sql, awkward_data))
