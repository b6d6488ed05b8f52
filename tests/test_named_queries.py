"""Tests that run every named query on the shared, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tallframe.plans import catalog
from tallframe.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, explain_plan, write_table

QUERIES = catalog()


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(spark, table_dir)
    return str(table_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(spark, table_dir, name, [])
    return str(table_dir)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql_without_cross_join(spark, data_dir, name):
    result = QUERIES[name].run(spark, data_dir)
    plan = explain_plan(result)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert_matches_sql(result, QUERIES[name].sql, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_and_empty_tables(spark, odd_dir, empty_dir, name):
    run_query, sql = QUERIES[name]
    edge_case_result = run_query(spark, odd_dir)
    empty_result = run_query(spark, empty_dir)
    assert edge_case_result.dtypes == empty_result.dtypes
    if sql:
        assert_matches_sql(edge_case_result, sql, odd_dir)
        assert_matches_sql(empty_result, sql, empty_dir)
    else:
        assert edge_case_result.collect()
        assert len(empty_result.collect()) == (
            12 if name == "classifier_comparison" else 0
        )
