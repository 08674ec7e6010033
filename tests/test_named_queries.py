"""Compare named queries with independent reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import inspect

import pytest

from tests.compare import assert_matches_sql
from wattmill.plans.catalog import load_expected_sql, get_named_queries

QUERIES = get_named_queries()
EXPECTED_SQL = load_expected_sql()
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def test_expected_sql_maps_to_documented_queries():
    assert EXPECTED_SQL.keys() <= QUERIES.keys()
    assert all(inspect.getdoc(query) for query in QUERIES.values())


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_sql(spark, data_dir, name, capsys):
    result_df = QUERIES[name](spark, data_dir)
    assert assert_matches_sql(result_df, EXPECTED_SQL[name], data_dir) > 0
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, many_slices, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), EXPECTED_SQL[name], awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in EXPECTED_SQL:
        assert_matches_sql(result_df, EXPECTED_SQL[name], empty_dir)
    else:
        assert result_df.collect() == []
