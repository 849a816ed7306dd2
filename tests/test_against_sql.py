"""Compare every query that has reference SQL against DuckDB, on both sample and edge-case tables."""

import re

import pytest

from tests.checking import assert_same_rows, execute_sql, side_by_side
from triplake.catalog import all_queries
from triplake.sql_checks import has_sql, load_sql

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if has_sql(query.package, query.name)
]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    def run_query(query, data_dir):
        result_df = query.run(
            spark, {"sample_dir": sample_dir, "awkward_dir": awkward_dir}[data_dir]
        )
        return result_df, result_df.toArrow()

    with side_by_side(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.name)
def test_query_matches_reference_sql(request, results, data_dir, query, capsys):
    result_df, actual = results.pop(request.node.name).result()
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )

    expected = execute_sql(data_dir, load_sql(query.package, query.name))

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, ordered=query.name.startswith("report_"))
