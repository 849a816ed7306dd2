import json
from pathlib import Path

import pytest

from tests.checking import assert_same_rows, execute_sql
from tests.records import app, metered, write_data_folder
from triplake.catalog import all_queries
from triplake.cli import main
from triplake.sql_checks import load_sql
from triplake.streaming.silver import read_silver_trips


@pytest.fixture
def published(tmp_path):
    return write_data_folder(
        tmp_path,
        metered_trips=[metered(tip_amount=None)],
        metered_restated=[metered(fare=15.0)] * 2,
        metered_incoming=[metered("2024-03-10 08:00")],
        app_trips=[app("2024-02-10 08:00")],
        app_backfill=[
            {name: str(value) for name, value in app("2023-12-10 08:00").items()}
        ],
    )


@pytest.fixture
def triplake(spark, lake, capsys):
    """Provide a CLI runner for the test lake that returns the exit status and parsed JSON output."""

    def run_command(command, *args):
        status = main([command, "--lake", lake.root, *args], spark)
        return status, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_build_maintenance_and_report_commands(triplake, published):
    status, inventory = triplake(
        "run", f"yellow_2024_01={published}/metered_trips.parquet"
    )
    assert (status, [table["rides"] for table in inventory]) == (0, [1, 0, 1, 1, 1, 1])
    assert triplake("report", "provider-summary")[1][0]["avg_tip_usd"] is None
    assert triplake("report", "uber-vs-lyft") == (1, [])

    status, results = triplake(
        "land",
        f"app_2024_02={published}/app_trips.parquet",
        f"app_2024_03={published}/none",
    )
    assert (status, [result["status"] for result in results]) == (
        1,
        ["landed", "failed"],
    )
    status, files = triplake("audit")
    assert (status, [file["verdict"] for file in files]) == (1, ["not_loaded", "ok"])
    assert triplake("load-month", "2024-02") == (0, [{"fhvhv": 1}])
    assert triplake("restate", "metered", "2024-01", f"{published}/none") == (2, [])
    assert triplake(
        "restate", "metered", "2024-01", f"{published}/metered_restated.parquet"
    ) == (0, [{"yellow": 2}])
    assert triplake(
        "backfill", "app", "2023-12", f"{published}/app_backfill.parquet"
    ) == (0, [{"fhvhv": 1}])

    _, daily_rows = triplake("report", "rides-per-day", "--end-date", "2024-01-31")
    assert [
        (row["trip_date"], row["provider"], row["total_revenue_usd"])
        for row in daily_rows
    ] == [
        ("2023-12-10", "uber", 10.0),
        ("2024-01-10", "yellow", 30.0),
    ]
    assert triplake("report", "top-routes", "--limit", "201") == (2, [])
    assert triplake(
        "sql",
        "SELECT count(*) - (SELECT sum(ride_count) FROM dow_demand) AS lost FROM trips",
    ) == (
        0,
        [{"lost": 0}],
    )
    assert triplake("audit")[0] == 0


def test_refresh_loads_landed_files_only_once(triplake, published):
    triplake("land", f"app_2024_02={published}/app_trips.parquet")

    assert triplake("refresh") == (0, [{"month": "2024-02", "fhvhv": 1}])
    assert triplake("refresh") == (0, [])


def test_conform_repair_and_close_workflow(triplake, published):
    triplake(
        "land",
        f"yellow_2024_01={published}/metered_trips.parquet",
        f"app_2024_02={published}/app_trips.parquet",
    )
    assert (
        triplake(
            "land",
            "--conform",
            "metered",
            f"metered_2024_03={published}/metered_incoming.parquet",
        )[0]
        == 0
    )
    assert triplake(
        "restate",
        "--raw-only",
        "metered",
        "2024-01",
        f"{published}/metered_restated.parquet",
    ) == (0, [{}])

    status, repairs = triplake("repair")
    assert (status, [repair["action"] for repair in repairs]) == (0, ["loaded"] * 3)
    status, months = triplake("close")
    assert (
        status,
        [(month["reported_rides"], month["net_rides"]) for month in months],
    ) == (0, [(2, 1), (1, 1), (1, 1)])


def test_quality_check_fails_for_month_with_single_trip(triplake, published):
    triplake("land", f"app_2024_02={published}/app_trips.parquet")
    status, checks = triplake("check", "2024-02")

    assert (
        status,
        [check["check_name"] for check in checks if not check["passed"]],
    ) == (1, ["days_without_trips"])
    assert triplake("check", "2024-03") == (2, [])


def test_stream_processes_available_raw_files(triplake, lake, published):
    triplake("land", f"app_2024_02={published}/app_trips.parquet")

    assert triplake("stream", "silver_trips") == (0, [])
    assert read_silver_trips(lake).count() == 1


def test_catalog_query_writes_to_output_dir(spark, published, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "daily_market_share" in capsys.readouterr().out

    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "daily_market_share",
                "--data",
                published,
                "--output",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_catalog_queries_run_on_landed_files(spark, triplake, sample_dir, tmp_path):
    metered_path, app_path, zones_path = (
        f"{sample_dir}/{name}.parquet"
        for name in ("metered_trips", "app_trips", "zones")
    )
    triplake("land", f"yellow_2024_01={metered_path}", f"app_2024_01={app_path}")
    assert triplake("query", "pickup_wait_times") == (2, [])

    triplake("land", f"zones={zones_path}")
    for name in ("pickup_wait_times", "tipping_by_provider"):
        assert triplake("query", name, "--output", str(tmp_path / name)) == (0, [])
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            execute_sql(sample_dir, load_sql("analytics", name)),
        )


def test_query_docs_match_catalog():
    lines = (Path(__file__).parents[1] / "QUERIES.md").read_text().splitlines()

    table_rows = [line for line in lines if line.startswith("| `")]
    assert table_rows == [
        f"| `{query.name}` | {query.summary} |" for query in all_queries().values()
    ]
