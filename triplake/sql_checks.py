"""Reference SQL for validating query results against an independent engine.

Each query's reference SQL is in `sql/<query>.sql` in its package. It targets DuckDB, reads views named
after the tables in a data directory, and favours readability over performance.
"""

from importlib.resources import files

# For queries starting with this line, `metered_restated` replaces the matching months of `metered_trips`.
REPUBLISHED_MARKER = "-- With the republished months in place."
CURRENT_METERED_SQL = """(FROM metered_trips WHERE file_month NOT IN (SELECT file_month FROM metered_restated)
          UNION ALL BY NAME FROM metered_restated)"""


def with_trip_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared raw and cleaned trip CTEs to `query`."""
    ctes = _read("operators", "clean_trips")
    if query.startswith(REPUBLISHED_MARKER):
        ctes = ctes.replace("metered_trips", CURRENT_METERED_SQL)
    return f"{ctes}SELECT * FROM (\n{query})"


def load_sql(package: str, name: str) -> str:
    """Load a SQL file from a package and prepend the shared trip CTEs."""
    return with_trip_ctes(_read(package, name))


def has_sql(package: str, name: str) -> bool:
    return files(f"triplake.{package}").joinpath("sql", f"{name}.sql").is_file()


def _read(package: str, name: str) -> str:
    return files(f"triplake.{package}").joinpath("sql", f"{name}.sql").read_text()
