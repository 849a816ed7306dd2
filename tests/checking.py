"""Helpers for comparing query results with each other and against DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb

from triplake.sql_checks import with_trip_ctes


def execute_sql(data_dir, statement):
    """Run a statement in DuckDB with the tables in `data_dir` registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def get_sql_rows(data_dir, query):
    """Run a DuckDB query that may reference the cleaned `trips` CTE, and return its rows as tuples."""
    return collect_rows(execute_sql(data_dir, with_trip_ctes(query)))


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates, tolerating float error caused by summation order."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


@contextmanager
def side_by_side(request, job):
    """Run `job` concurrently with the parameters of each selected test in the module. Yield futures keyed by test name.

    Small queries are dominated by planning time, so running several at once speeds up the suite considerably.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(5)
    try:
        yield {test.name: pool.submit(job, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def get_file_mtimes(directory):
    """Return the modification time of each Parquet part file under `directory`, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("part-*.parquet")
    }


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
