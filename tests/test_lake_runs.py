from dataclasses import replace
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, get_file_mtimes, collect_rows, execute_sql
from tests.records import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    app,
    app_trips,
    land_records,
    create_df,
    metered,
    monthly_source,
)
from triplake import APP, METERED, Lake
from triplake.analytics.queries import daily_market_share
from triplake.operators.cleaning import RULES, MissingColumnsError
from triplake.plans import incremental, layout, repair
from triplake.plans.backfill import backfill_month
from triplake.plans.full_run import run_pipeline, iter_pipeline_steps
from triplake.plans.gold import (
    BY_HOUR,
    BY_ROUTE,
    DOW_DEMAND,
    RIDES_PER_HOUR,
    ROLLUPS,
    TOP_ROUTES,
)
from triplake.plans.incremental import load_month, load_new_months, replace_month
from triplake.plans.queries import partition_silver_by_day, query_stored_lake
from triplake.plans.reconciliation import _find_stale_feeds, audit_files
from triplake.plans.repair import repair_lake
from triplake.plans.silver import read_silver
from triplake.plans.views import run_sql_query
from triplake.sources.dataset import read_trips
from triplake.sources.landing import Source, UnreachableSourceError, land, land_again
from triplake.sources.scratch import staged
from triplake.sources.table import SCHEMA_FILE, Table, UnfinishedTableError
from triplake.sql_checks import load_sql

# February's files contain late-arriving January trips and a trip with an incorrect timestamp.
FILES = {
    (METERED, JANUARY): [
        metered(),
        metered(fare=-1.0),
        metered("2009-01-01 00:10", tip_amount=None),
    ],
    (APP, JANUARY): [app(), app(fare=30.0), app(licence="HV0005", route=(3, 4))],
    (METERED, FEBRUARY): [
        metered("2024-02-10 09:00"),
        metered(fare=20.0),
        metered("2033-03-03 03:03"),
    ],
    (APP, FEBRUARY): [app("2024-02-10 09:00"), app("2024-02-09 10:00"), app(fare=50.0)],
}
RESTATED_FEBRUARY = [
    metered("2024-02-10 09:00", fare=11.0),
    metered("2024-02-11 09:00"),
]


def sources(spark, files=FILES):
    return [
        monthly_source(spark, feed, month, records)
        for (feed, month), records in files.items()
    ]


def read_lake_contents(lake):
    return [
        collect_rows(df)
        for df in (read_silver(lake), *(rollup.read(lake) for rollup in ROLLUPS))
    ]


def assert_same_contents(lake, expected):
    for actual_rows, expected_rows in zip(
        read_lake_contents(lake), expected, strict=True
    ):
        assert_same_rows(actual_rows, expected_rows)


def rebuild_lake_contents(spark, lake_dir, files):
    lake = Lake(spark, str(lake_dir))
    run_pipeline(lake, sources(spark, files))
    return read_lake_contents(lake)


@pytest.fixture(scope="module")
def full_build(spark, tmp_path_factory):
    return rebuild_lake_contents(spark, tmp_path_factory.mktemp("full"), FILES)


@pytest.fixture(scope="module")
def restated_build(spark, tmp_path_factory):
    return rebuild_lake_contents(
        spark,
        tmp_path_factory.mktemp("restated"),
        FILES | {(METERED, FEBRUARY): RESTATED_FEBRUARY},
    )


def test_rerun_overwrites_tables_with_identical_data(spark, lake, full_build):
    run_pipeline(lake, sources(spark))
    silver_files = get_file_mtimes(lake.path("silver"))
    inventory_df = run_pipeline(lake, sources(spark))

    assert not set(silver_files) & set(get_file_mtimes(lake.path("silver")))
    assert_same_contents(lake, full_build)
    assert collect_rows(inventory_df) == [
        ("silver", "yellow", 5, 5),
        ("silver", "fhvhv", 6, 6),
        ("gold", "rides_per_hour", 8, 11),
        ("gold", "provider_summary", 3, 11),
        ("gold", "top_routes", 3, 11),
        ("gold", "dow_demand", 7, 11),
    ]
    rows_per_file = [
        collect_rows(pq.ParquetFile(file).read())
        for file in sorted(get_file_mtimes(RIDES_PER_HOUR.table(lake).path))
    ]
    hours = [row[1:3] for rows in rows_per_file for row in rows]
    assert hours == sorted(hours)


@pytest.mark.parametrize("steps_done", range(1, 9))
def test_resume_skips_completed_steps_and_matches_full_build(
    spark, lake, full_build, steps_done
):
    list(
        islice(
            iter_pipeline_steps(lake, sources(spark), resume=True, files_at_once=1),
            steps_done,
        )
    )
    mtimes_before = get_file_mtimes(lake.root)
    run_pipeline(lake, sources(spark), resume=True)

    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    assert_same_contents(lake, full_build)


def run_until(lake, last_step, **options):
    assert last_step in iter_pipeline_steps(
        lake, sources(lake.spark), files_at_once=1, **options
    )


def test_partially_loaded_table_is_unreadable(spark, lake):
    run_pipeline(lake, sources(spark))
    run_until(lake, "silver/fhvhv/2024-01-01")

    assert lake.silver(METERED).read().count() == 5
    with pytest.raises(UnfinishedTableError, match="fhvhv"):
        read_silver(lake)


def test_resume_rewrites_partially_written_tables(spark, lake, full_build):
    run_until(lake, "silver/fhvhv", resume=True)
    for table in (
        lake.raw("app_2024_01"),
        lake.silver(APP),
        lake.silver(APP).partition(("2024-02-01",)),
    ):
        Path(min(get_file_mtimes(table.path))).write_bytes(b"")
        Path(table.path, SCHEMA_FILE).unlink()
    run_pipeline(lake, sources(spark), resume=True)

    assert_same_contents(lake, full_build)


def test_resume_detects_new_raw_files(spark, lake, full_build):
    run_pipeline(lake, sources(spark)[:3], resume=True)
    run_pipeline(lake, sources(spark), resume=True)

    assert_same_contents(lake, full_build)


def test_resume_detects_removed_raw_file(spark, lake, tmp_path):
    run_pipeline(lake, sources(spark))
    Path(lake.raw("app_2024_01").path).rename(tmp_path / "withdrawn")

    assert [row.rides for row in run_pipeline(lake, resume=True).collect()] == [
        5,
        3,
        8,
        8,
        8,
        8,
    ]


def test_resume_detects_changed_cleaning_rule(spark, lake, monkeypatch):
    run_pipeline(lake, sources(spark))
    monkeypatch.setitem(RULES, "fare", "fare_amount > 15")

    assert [row.rides for row in run_pipeline(lake, resume=True).collect()] == [
        1,
        2,
        3,
        3,
        3,
        3,
    ]


def test_missing_column_fails_pipeline_before_table_is_modified(
    spark, lake, full_build
):
    run_pipeline(lake, sources(spark))
    lake.raw("app_2024_03").overwrite(
        create_df(spark, "app_trips", [app()]).drop("tips")
    )
    with pytest.raises(MissingColumnsError, match="app_2024_03"):
        run_pipeline(lake)

    assert_same_contents(lake, full_build)


def test_full_and_incremental_loads_share_load_state(spark, lake, full_build):
    run_pipeline(lake, sources(spark)[:1])
    land(lake, sources(spark))
    assert load_new_months(lake) == {
        JANUARY: {"fhvhv": 3},
        FEBRUARY: {"yellow": 3, "fhvhv": 3},
    }
    assert_same_contents(lake, full_build)

    mtimes_after_load = get_file_mtimes(lake.root)
    run_pipeline(lake, resume=True)
    assert load_new_months(lake) == {}
    assert get_file_mtimes(lake.root) == mtimes_after_load


def test_unreachable_source_prevents_silver_and_gold_builds(spark, lake, tmp_path):
    missing_source = Source.from_parquet(
        spark, "app_2024_03", str(tmp_path / "never_published")
    )
    with pytest.raises(UnreachableSourceError, match="app_2024_03"):
        run_pipeline(lake, [missing_source, *sources(spark)])

    assert [path.name for path in Path(lake.root).iterdir()] == ["raw"]


def test_incremental_loads_match_full_build_without_reading_earlier_trips(
    spark, lake, full_build
):
    land(lake, sources(spark))
    assert load_month(lake, JANUARY) == {"yellow": 2, "fhvhv": 3}

    # Corrupt January's trip files while February loads, so any attempt to read them would fail.
    january_files = [
        file
        for file in get_file_mtimes(lake.root)
        if "/silver/" in file or "_2024_01" in file
    ]
    january_backup = {file: Path(file).read_bytes() for file in january_files}
    unaffected_gold_mtimes = get_file_mtimes(
        f"{RIDES_PER_HOUR.table(lake).path}/trip_month=2009-01-01"
    )
    for file, content in january_backup.items():
        Path(file).write_bytes(bytes(len(content)))
    assert load_month(lake, FEBRUARY) == {"yellow": 3, "fhvhv": 3}
    for file, content in january_backup.items():
        Path(file).write_bytes(content)

    assert_same_contents(lake, full_build)
    mtimes_after_load = get_file_mtimes(lake.root)
    assert (
        unaffected_gold_mtimes
        and unaffected_gold_mtimes.items() <= mtimes_after_load.items()
    )
    assert load_month(lake, FEBRUARY) == {}
    assert get_file_mtimes(lake.root) == mtimes_after_load


def test_restatement_matches_rebuild_and_persists_after_rerun(
    spark, lake, restated_build
):
    run_pipeline(lake, sources(spark))
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(lake.path("silver")).items()
        if "yellow/file_month=2024-02" not in file
    }
    for _ in range(2):
        replace_month(
            lake,
            METERED,
            FEBRUARY,
            create_df(spark, "metered_trips", RESTATED_FEBRUARY),
        )
        assert_same_contents(lake, restated_build)
    assert unaffected_mtimes.items() <= get_file_mtimes(lake.root).items()

    run_pipeline(lake, sources(spark))
    assert_same_contents(lake, restated_build)


def test_reload_recovers_restatement_that_failed_before_gold_refresh(
    spark, lake, restated_build, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    run_pipeline(lake, sources(spark))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "refresh_gold", raise_connection_error)
        replace_month(
            lake,
            METERED,
            FEBRUARY,
            create_df(spark, "metered_trips", RESTATED_FEBRUARY),
        )
    load_month(lake, FEBRUARY)

    assert_same_contents(lake, restated_build)


def test_unreadable_replacement_leaves_raw_file_unchanged(spark, lake):
    run_pipeline(lake, sources(spark))
    mtimes_before = get_file_mtimes(lake.root)
    unreadable_df = (
        lake.raw("metered_2024_02")
        .read()
        .withColumn("extra", F.raise_error("bad page").cast("double"))
    )
    with pytest.raises(Exception, match="bad page"):
        replace_month(lake, METERED, FEBRUARY, unreadable_df)

    assert get_file_mtimes(lake.root) == mtimes_before


def test_pipeline_fails_without_data_loss_on_partially_replaced_month(
    spark, lake, full_build
):
    run_pipeline(lake, sources(spark))
    lake.raw("metered_2024_02").mark_unfinished()
    with pytest.raises(UnfinishedTableError, match="metered_2024_02"):
        run_pipeline(lake)

    assert_same_contents(lake, full_build)


def test_restatement_without_valid_trips_removes_month(spark, lake):
    land_records(lake, METERED, JANUARY, [metered()])
    load_month(lake, JANUARY)
    replace_month(
        lake, METERED, JANUARY, create_df(spark, "metered_trips", [metered(fare=0.0)])
    )

    assert read_lake_contents(lake) == [[]] * 5


def test_backfill_is_idempotent(spark, lake):
    land_records(lake, APP, FEBRUARY, [app("2024-02-10 09:00")])
    load_month(lake, FEBRUARY)
    export_df = create_df(
        spark,
        "app_backfill",
        [{name: f" {value} " for name, value in app(fare=12.5).items()}] * 2,
    )
    for _ in range(2):
        assert backfill_month(lake, APP, JANUARY, export_df) == {"fhvhv": 2}

    assert_same_rows(
        read_silver(lake).select("provider", "fare_amount"),
        [("uber", 10.0), *[("other", 12.5)] * 2],
    )


def test_audit_reports_out_of_sync_layer_for_each_file(spark, lake):
    run_pipeline(lake, sources(spark))
    modified_records = [app(fare=10.01), *FILES[APP, JANUARY][1:]]
    lake.raw("app_2024_01").overwrite(create_df(spark, "app_trips", modified_records))
    Path(lake.raw("app_2024_02").path, SCHEMA_FILE).unlink()
    totals_table = BY_HOUR.table(lake)
    totals_table.replace_partitions(
        totals_table.read().limit(0), [("metered", "2024-02-01")]
    )

    stale_gold = "dow_demand,provider_summary,rides_per_hour"
    assert sorted(collect_rows(audit_files(lake))) == [
        ("app", JANUARY, 3, 3, 3, 3, None, "silver_differs"),
        ("app", FEBRUARY, 0, 0, 3, 3, None, "raw_missing"),
        ("metered", JANUARY, 3, 2, 2, 2, stale_gold, "gold_differs"),
        ("metered", FEBRUARY, 3, 3, 3, 0, stale_gold, "totals_differ"),
    ]


def test_audit_detects_stale_top_routes_and_reuses_route_aggregation(
    spark, lake, capsys
):
    run_pipeline(lake, sources(spark))
    TOP_ROUTES.table(lake).overwrite(
        staged(TOP_ROUTES.read(lake).filter("provider != 'lyft'"))
    )
    audit_df = audit_files(lake)

    assert {(row.feed, row.stale_gold) for row in audit_df.collect()} == {
        ("app", "top_routes"),
        ("metered", None),
    }
    audit_df.explain()
    assert "ReusedExchange [pickup_location_id" in capsys.readouterr().out


BUSIEST = (1, "uber", 5)
SECOND = (2, "lyft", 4)
THIRD = (3, "yellow", 3)
NO_ZONE = (None, "yellow", 1)


@pytest.mark.parametrize(
    ("stored", "stale"),
    [
        ([BUSIEST, SECOND], []),
        ([BUSIEST, SECOND, SECOND], []),
        ([BUSIEST, THIRD], ["app"]),
        ([BUSIEST, SECOND, (3, "yellow", 9)], ["metered"]),
        ([BUSIEST, SECOND, NO_ZONE], ["metered"]),
        ([], ["app", "app"]),
    ],
)
def test_incorrect_or_missing_top_route_marks_its_feed_stale(
    spark, lake, stored, stale
):
    def create_totals_df(routes):
        routes_df = spark.createDataFrame(
            routes, "pickup_location_id bigint, provider string, rides bigint"
        )
        return routes_df.selectExpr(
            "*",
            "7L AS dropoff_location_id",
            "rides * 10D AS fares",
            "rides * 5D AS minutes",
        )

    top_two_rollup = replace(TOP_ROUTES, keep_busiest=2)
    metric_exprs = ["rides AS ride_count", "10D AS avg_fare", "5D AS avg_duration_min"]
    top_two_rollup.table(lake).overwrite(
        create_totals_df(stored).selectExpr(*top_two_rollup.keys, *metric_exprs)
    )

    stale_feeds_df = _find_stale_feeds(
        lake, top_two_rollup, create_totals_df([BUSIEST, SECOND, THIRD, NO_ZONE])
    )
    assert [feed for feed, _ in stale_feeds_df.collect()] == stale


def test_repair_loads_only_new_or_changed_files_and_is_idempotent(
    spark, lake, restated_build
):
    run_pipeline(lake, sources(spark)[:3])
    land(lake, sources(spark))
    lake.raw("metered_2024_02").overwrite(
        create_df(spark, "metered_trips", RESTATED_FEBRUARY)
    )
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(lake.root).items()
        if "/raw/" in file or "file_month=2024-01" in file
    }

    assert [action for *_, action in repair_lake(lake)] == [
        "kept",
        "reloaded",
        "kept",
        "loaded",
    ]
    assert_same_contents(lake, restated_build)
    mtimes_after_repair = get_file_mtimes(lake.root)
    assert unaffected_mtimes.items() <= mtimes_after_repair.items()
    assert {action for *_, action in repair_lake(lake)} == {"kept"} and load_new_months(
        lake
    ) == {}
    assert get_file_mtimes(lake.root) == mtimes_after_repair


def test_repair_detects_corruption_not_reflected_in_load_metadata(
    spark, lake, full_build
):
    run_pipeline(lake, sources(spark))
    for table, column in (
        (BY_ROUTE.table(lake), "dropoff_location_id"),
        (DOW_DEMAND.table(lake), "avg_fare"),
    ):
        table.overwrite(
            staged(
                table.read().withColumn(
                    column, F.expr(f"{column} + int(provider = 'lyft')")
                )
            )
        )
    assert [row.verdict for row in sorted(audit_files(lake).collect())] == [
        "totals_differ",
        "gold_differs",
        "ok",
        "ok",
    ]

    for table in (
        lake.silver(METERED),
        lake.silver(METERED).partition(("2024-02-01",)),
        TOP_ROUTES.table(lake),
    ):
        table.mark_unfinished()
    assert [action for *_, action in repair_lake(lake)] == [
        "kept",
        "loaded",
        "kept",
        "kept",
    ]
    assert_same_contents(lake, full_build)


@pytest.fixture
def audited_tables(lake, monkeypatch):
    """Return a function that lists the tables in a layer scanned by the latest repair's audit."""
    scanned_files = []

    def audit_files_spy(*args, **kwargs):
        audit_df = audit_files(*args, **kwargs)
        scanned_files[:] = audit_df.inputFiles()
        return audit_df

    def get_scanned_tables(layer):
        layer_dir = lake.path(layer, "")
        return {
            file.split(layer_dir)[1].split("/")[0].removesuffix(".parquet")
            for file in scanned_files
            if layer_dir in file
        }

    monkeypatch.setattr(repair, "audit_files", audit_files_spy)
    return get_scanned_tables


def test_repair_skips_checksum_for_file_pending_load(
    spark, lake, full_build, audited_tables
):
    run_pipeline(lake, sources(spark)[:3])
    land(lake, sources(spark))

    assert [action for *_, action in repair_lake(lake)] == [
        "kept",
        "kept",
        "kept",
        "loaded",
    ]
    assert audited_tables("raw") == {
        "metered_2024_01",
        "metered_2024_02",
        "app_2024_01",
    }
    assert_same_contents(lake, full_build)


def test_repair_skips_gold_audit_when_load_is_pending(spark, lake, audited_tables):
    run_pipeline(lake, sources(spark)[:3])
    land(lake, sources(spark))

    repair_lake(lake)
    assert audited_tables("gold") == set()
    repair_lake(lake)
    assert audited_tables("gold") == {rollup.name for rollup in ROLLUPS}


def test_repair_loads_missing_silver_month_only_if_it_has_valid_trips(
    spark, lake, tmp_path
):
    run_pipeline(lake, sources(spark, {(APP, JANUARY): [app()]}))
    Path(lake.silver(APP).partition(("2024-01-01",)).path).rename(tmp_path / "lost")
    invalid_records = [app(route=(None, 2)), app(fare=None)]
    land_records(lake, APP, FEBRUARY, [*invalid_records * 20, *[app(licence=None)] * 2])
    land_records(lake, APP, MARCH, invalid_records)
    land_again(lake, APP, APRIL, create_df(spark, "app_trips", []))

    assert [action for *_, action in repair_lake(lake)] == [
        "loaded",
        "loaded",
        "kept",
        "kept",
    ]
    assert lake.silver(APP).partitions() == [("2024-01-01",), ("2024-02-01",)]
    assert_same_rows(
        TOP_ROUTES.read(lake).select("provider", "ride_count"),
        [("uber", 1), ("other", 2)],
    )


def test_repair_failure_on_corrupt_unloaded_file_leaves_lake_readable(
    spark, lake, full_build
):
    run_pipeline(lake, sources(spark))
    land_records(lake, APP, MARCH, [app()])
    # This corruption is synthetic, created only for the test.
    Path(lake.raw("app_2024_03").path, "part-99999.parquet").write_bytes(bytes(100))
    with pytest.raises(Exception, match="part-99999"):
        repair_lake(lake)

    assert_same_contents(lake, full_build)


def test_repair_failure_during_partition_overwrite_leaves_table_unfinished(
    spark, lake, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    run_pipeline(lake, sources(spark)[:1])
    land_again(
        lake, METERED, JANUARY, create_df(spark, "metered_trips", [metered(fare=11.0)])
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", raise_connection_error)
        repair_lake(lake)

    assert not lake.silver(METERED).is_finished()


def test_queries_on_fully_loaded_lake_do_not_read_raw_files(spark, lake):
    run_pipeline(lake, sources(spark))
    for file in get_file_mtimes(lake.path("raw")):
        Path(file).write_bytes(b"")
    mtimes_before = get_file_mtimes(lake.root)

    assert (
        sum(row.rides for row in daily_market_share(spark, lake.root).collect()) == 11
    )
    assert (
        sum(
            row.top_route_rides for row in query_stored_lake(spark, lake.root).collect()
        )
        == 11
    )
    assert collect_rows(
        run_sql_query(
            lake, "WITH cabs AS (FROM yellow) SELECT count(*), '{}' FROM cabs;"
        )
    ) == [(5, "{}")]
    with pytest.raises(AnalysisException):
        run_sql_query(lake, "INSERT INTO dow_demand SELECT * FROM dow_demand")
    assert get_file_mtimes(lake.root) == mtimes_before

    TOP_ROUTES.table(lake).mark_unfinished()
    assert collect_rows(run_sql_query(lake, "SELECT count(*) FROM fhvhv")) == [(6,)]
    with pytest.raises(UnfinishedTableError, match="top_routes"):
        query_stored_lake(spark, lake.root)


def test_queries_fall_back_to_raw_files_missing_from_silver(spark, lake):
    run_pipeline(lake, sources(spark)[:3])
    land(lake, sources(spark))

    assert read_trips(spark, lake.root).count() == 11


def test_daily_partitions_contain_all_trips_in_one_file_each(spark, awkward_dir):
    partition_stats = partition_silver_by_day(spark, awkward_dir).toArrow()

    assert set(partition_stats["file_count"].to_pylist()) == {1}
    assert_same_rows(
        partition_stats.drop_columns("file_count"),
        execute_sql(awkward_dir, load_sql("plans", "day_folder_contents")),
    )


def test_large_daily_partition_is_split_into_multiple_files(spark, lake):
    layout.store_trips_by_day(
        lake,
        app_trips(spark, [app()] * 25 + [app("2024-01-11 08:00")]),
        max_rows_per_file=10,
    )

    assert_same_rows(
        layout.summarise_partitions(lake).select("row_count", "file_count"),
        [(25, 3), (1, 1)],
    )
