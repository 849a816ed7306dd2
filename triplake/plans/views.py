"""Ad hoc SQL queries over complete silver and gold tables. Raw files are never read."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from triplake.feeds import FEEDS
from triplake.plans.gold import ROLLUPS
from triplake.plans.silver import read_silver
from triplake.sources.lake import Lake
from triplake.sources.table import UnfinishedTableError


def get_table_readers(lake: Lake) -> dict[str, Callable[[], DataFrame]]:
    """Map each silver and gold table name to a reader, plus `trips` for the union of both silver tables."""
    silver_readers = {
        feed.silver_table: partial(read_silver, lake, [feed]) for feed in FEEDS
    }
    return {
        "trips": partial(read_silver, lake),
        **silver_readers,
        **{r.name: partial(r.read, lake) for r in ROLLUPS},
    }


def run_sql_query(lake: Lake, query: str) -> DataFrame:
    """Run a Spark SQL query against the tables from `get_table_readers`.

    The table names are CTEs scoped to this query, and non-query statements are rejected, so no table can be
    modified. Raises `UnfinishedTableError` if a referenced table is missing or incomplete.
    """
    readers, tables = get_table_readers(lake), {}
    for name, reader in readers.items():
        with suppress(UnfinishedTableError):
            tables[name] = reader()
    if not tables:
        raise UnfinishedTableError(f"{lake.root} has no finished silver or gold table")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
    try:
        return lake.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)
    except AnalysisException as error:
        missing_table = (
            (error.getMessageParameters() or {})
            .get("relationName", "")
            .strip("`")
            .lower()
        )
        if missing_table in readers:
            raise UnfinishedTableError(
                f"The query needs {missing_table}, which is missing or unfinished"
            ) from None
        raise
