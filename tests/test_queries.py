"""Tests that every query satisfies common invariants and matches its SQL definition, if it has one."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillsight.definitions import PACKAGE_DIR, read_sql_definition
from tillsight.queries import discover_queries
from tillsight.sources.tables import read_purchases

QUERIES = {**discover_queries(), "scanned_purchases": read_purchases}
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in PACKAGE_DIR.rglob("*.sql")}
)
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(
    spark, large_data_spark, small_dir, awkward_dir, empty_dir, name
):
    def check_query(session, data_dir):
        result = QUERIES[name](session, data_dir)
        assert_matches_sql(result, read_sql_definition(name), data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython",
            result._jdf.queryExecution().executedPlan().toString(),
        )

    # Small jobs spend most of their time waiting, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        sample_future = pool.submit(check_query, spark, small_dir)
        edge_case_future = pool.submit(check_query, large_data_spark, awkward_dir)
        empty_future = pool.submit(check_query, spark, empty_dir)
    sample_future.result()
    edge_case_future.result()
    empty_future.result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_definition_handles_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"report_run": 9, "report_sizes": 9, "ticket_effects": 5}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
