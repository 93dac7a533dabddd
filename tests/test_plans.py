"""Compare every query that has an exact result with its reference SQL."""

import importlib
import importlib.util

import pytest

from tagtable.plans.catalog import discover_queries
from tests.compare import assert_matches_sql, connect
from tests.helpers import get_physical_plan


def discover_queries_with_sql() -> dict:
    """Pair each query with its reference SQL, the uppercase constant of the same name in the sibling `_sql` module."""
    queries = {}
    for name, query in discover_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(sql_module_name))
            if importlib.util.find_spec(sql_module_name)
            else {}
        )
        if name.upper() in statements:
            queries[name] = (query, statements[name.upper()])
    return queries


QUERIES_WITH_SQL = discover_queries_with_sql()


@pytest.fixture
def check(spark, write_plans):
    """Compare a query with its reference SQL, and check its result and write plans for disallowed operators."""

    def check_query(name, data_dir):
        query, sql = QUERIES_WITH_SQL[name]
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, connect(data_dir), sql)
        plans = "".join([get_physical_plan(result_df), *write_plans])
        assert not [
            node
            for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
            if node in plans
        ]

    return check_query


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(check, awkward_dir, name):
    check(name, awkward_dir)
