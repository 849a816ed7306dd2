"""Command-line interface. Run `python -m triplake --help` for usage."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.catalog import all_queries
from triplake.feeds import FEEDS_BY_NAME
from triplake.plans.backfill import backfill_month
from triplake.plans.closing import close_books
from triplake.plans.full_run import run_pipeline
from triplake.plans.incremental import load_month, load_new_months, replace_month
from triplake.plans.reconciliation import audit_files
from triplake.plans.repair import repair_lake
from triplake.plans.views import run_sql_query
from triplake.quality.acceptance import check_landed_month
from triplake.reports.gold_reports import REPORTS, head_to_head
from triplake.session import build_session
from triplake.sources.dataset import read_feeds
from triplake.sources.lake import Lake
from triplake.sources.landing import (
    FAILED,
    Source,
    UnreachableSourceError,
    land,
    land_again,
)
from triplake.sources.layouts import land_with_schema, get_canonical_schema
from triplake.sources.table import UnfinishedTableError
from triplake.streaming.jobs import STREAM_JOBS
from triplake.streaming.replay import process_available_files

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 if it found a problem, or 2 if its input was invalid or unavailable."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for query in all_queries().values():
            print(f"{query.name:32}{query.summary}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("triplake").setLevel(logging.INFO)
    try:
        return (
            arguments.handler(spark or build_session(arguments.master), arguments) or 0
        )
    except (
        ValueError,
        AnalysisException,
        UnfinishedTableError,
        UnreachableSourceError,
    ) as error:
        print(f"triplake: {error}", file=sys.stderr)
        return 2


def _land(spark: SparkSession, arguments: Arguments) -> int:
    """Land Parquet files in the raw zone, skipping those that already exist."""
    lake = Lake(spark, arguments.lake)
    sources = _build_sources(spark, arguments)
    if feed := FEEDS_BY_NAME.get(arguments.conform):
        results = land_with_schema(
            lake, feed, sources, get_canonical_schema(lake, feed)
        )
    else:
        results = land(lake, sources)
    for result in results:
        print(json.dumps(result._asdict()))
    return int(any(result.status == FAILED for result in results))


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Land any given files, then rebuild silver and gold from the whole raw zone."""
    _print_records(
        run_pipeline(
            Lake(spark, arguments.lake),
            _build_sources(spark, arguments),
            arguments.resume,
        )
    )


def _check(spark: SparkSession, arguments: Arguments) -> int:
    """Validate one month's landed files before loading."""
    checks = check_landed_month(Lake(spark, arguments.lake), arguments.month).collect()
    for check in checks:
        print(json.dumps(check.asDict(), default=str))
    return int(not all(check.passed for check in checks))


def _load_month(spark: SparkSession, arguments: Arguments) -> None:
    """Merge one month's landed files into silver and gold."""
    print(json.dumps(load_month(Lake(spark, arguments.lake), arguments.month)))


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load the months that have new or changed files."""
    for month, rows_written in load_new_months(Lake(spark, arguments.lake)).items():
        print(json.dumps({"month": f"{month:%Y-%m}", **rows_written}))


def _restate(spark: SparkSession, arguments: Arguments) -> None:
    """Replace one month of a feed with a republished Parquet file."""
    lake = Lake(spark, arguments.lake)
    feed = FEEDS_BY_NAME[arguments.feed]
    replace = land_again if arguments.raw_only else replace_month
    print(
        json.dumps(
            replace(lake, feed, arguments.month, spark.read.parquet(arguments.path))
            or {}
        )
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill one month of a feed from a Parquet export whose columns are all strings."""
    lake = Lake(spark, arguments.lake)
    feed = FEEDS_BY_NAME[arguments.feed]
    print(
        json.dumps(
            backfill_month(
                lake, feed, arguments.month, spark.read.parquet(arguments.path)
            )
        )
    )


def _audit(spark: SparkSession, arguments: Arguments) -> int:
    """Reconcile the raw zone, silver, totals and gold for each source file."""
    results = sorted(audit_files(Lake(spark, arguments.lake)).collect())
    for result in results:
        print(json.dumps(result.asDict(), default=str))
    return int(any(result.verdict != "ok" for result in results))


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Reprocess only the data that the audit reports as missing or stale."""
    for repair in repair_lake(Lake(spark, arguments.lake)):
        print(json.dumps(repair._asdict(), default=str))


def _close(spark: SparkSession, arguments: Arguments) -> None:
    """Write trips, excluding resent duplicates and voided trips, and print each month's statement."""
    statement = close_books(
        Lake(spark, arguments.lake), read_feeds(spark, arguments.lake)
    )
    _print_records(statement.orderBy("trip_month", "provider"))


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL query over `trips` and the silver and gold tables, and print one JSON record per line."""
    _print_records(run_sql_query(Lake(spark, arguments.lake), arguments.statement))


def _report(spark: SparkSession, arguments: Arguments) -> int:
    """Print a report from the gold tables, one JSON record per line."""
    report, parameters = REPORTS[arguments.report]
    df = report(
        Lake(spark, arguments.lake),
        **{name: getattr(arguments, name) for name in parameters},
    )
    if report is head_to_head and df.isEmpty():
        print("triplake: neither provider has any trips", file=sys.stderr)
        return 1
    _print_records(df)
    return 0


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job until all available raw files are processed, or indefinitely with --every."""
    lake = Lake(spark, arguments.lake)
    job = STREAM_JOBS[arguments.job]
    if arguments.every:
        job(lake).trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        process_available_files(lake, job)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a catalog query on a lake or data directory, and preview the result or write it to Parquet."""
    result = all_queries()[arguments.name].run(spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="triplake", description="Build and query a lake of trips."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if requires_lake:
            subparser.add_argument(
                "--lake",
                required=True,
                help="the lake's root, such as s3a://bucket/trips",
            )
        return subparser

    source_kwargs = {
        "metavar": "NAME=PATH",
        "type": named_path,
        "help": "such as app_2024_01=s3a://open/jan.parquet",
    }
    land_parser = add_command("land", _land)
    land_parser.add_argument("sources", nargs="+", **source_kwargs)
    land_parser.add_argument(
        "--conform",
        choices=FEEDS_BY_NAME,
        help="convert to the layout of this feed's oldest file",
    )
    run_parser = add_command("run", _run)
    run_parser.add_argument("sources", nargs="*", **source_kwargs)
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the months and tables that are already up to date",
    )

    add_command("refresh", _refresh)
    for month_parser in (
        add_command("check", _check),
        add_command("load-month", _load_month),
    ):
        month_parser.add_argument("month", type=year_and_month, help="YYYY-MM")
    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument(
        "--raw-only",
        action="store_true",
        help="leave the loading to a stream or a later refresh",
    )
    for replace_parser in (restate_parser, add_command("backfill", _backfill)):
        replace_parser.add_argument("feed", choices=FEEDS_BY_NAME)
        replace_parser.add_argument("month", type=year_and_month, help="YYYY-MM")
        replace_parser.add_argument("path")

    add_command("audit", _audit)
    add_command("repair", _repair)
    add_command("close", _close)
    add_command("sql", _sql).add_argument("statement")
    report_subparsers = add_command("report", _report).add_subparsers(
        dest="report", required=True
    )
    for name, (_, parameters) in REPORTS.items():
        report_parser = report_subparsers.add_parser(name)
        for parameter in parameters:
            report_parser.add_argument(f"--{parameter.replace('_', '-')}")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '5 minutes'",
    )

    query_parser = add_command("query", _query, requires_lake=False)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data",
        "--lake",
        required=True,
        help="a folder of published tables, or a lake's root",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def year_and_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_sources(spark: SparkSession, arguments: Arguments) -> list[Source]:
    return [Source.from_parquet(spark, name, path) for name, path in arguments.sources]


def _print_records(df: DataFrame) -> None:
    for (record,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(record)
