"""Tests for restarts, replays and crash recovery. Full-table results are compared with SQL in `test_against_sql`."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.checking import assert_same_rows, get_file_mtimes, collect_rows
from tests.records import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    app,
    to_datetime,
    land_records,
    create_df,
    metered,
)
from triplake import APP, METERED
from triplake.operators.cleaning import MissingColumnsError
from triplake.operators.totals import as_totals
from triplake.plans.gold import RIDES_PER_HOUR, ROLLUPS, ConflictingWriterError
from triplake.plans.incremental import load_month, replace_month
from triplake.sources.dataset import get_sources_by_month, read_feeds, read_trips
from triplake.sources.landing import land_again
from triplake.sources.table import Table, UnfinishedTableError
from triplake.streaming import (
    gold,
    lateness,
    raw_streams,
    reversals,
    rollups,
    silver,
    spells,
)
from triplake.streaming.jobs import STREAM_JOBS
from triplake.streaming.raw_streams import ChangedFileError
from triplake.streaming.replay import process_available_files
from triplake.streaming.sinks import DeduplicatingSink

# Maps each job to its result reader and the name of the reference SQL query it must match.
RESULTS = {
    "silver_trips": (silver.read_silver_trips, "stream_silver_trips"),
    "distinct_trips": (silver.read_distinct_trips, "stream_deduplicate_trips"),
    "rides_per_hour": (RIDES_PER_HOUR.read, "stream_rides_per_hour"),
    "daily_top_routes": (rollups.read_daily_top_routes, "stream_top_routes"),
    "zone_demand": (rollups.read_zone_demand, "stream_zone_demand"),
    "zone_busy_spells": (spells.read_zone_busy_spells, "stream_zone_busy_spells"),
    "fare_reversals": (reversals.read_fare_reversals, "stream_fare_reversals"),
    "late_trips": (lateness.read_late_trips, "stream_late_trips"),
}


def delete_checkpoint_commit(lake, job, batch_id):
    """Delete a batch's commit log entry to simulate a crash between writing the batch and committing it."""
    commits_dir = Path(lake.checkpoint(job), "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_late_trip_merges_sessions_exactly_once_after_crash_during_partition_replacement(
    lake, monkeypatch
):
    boundary = datetime(1970, 1, 1) + timedelta(seconds=705 * spells.PERIOD_SECONDS)
    before = boundary - timedelta(minutes=10)
    after = boundary + timedelta(minutes=10)
    land_records(lake, APP, JANUARY, [app(before), app(after)])
    process_available_files(lake, spells.zone_busy_spells)
    assert spells.read_zone_busy_spells(lake).count() == 2

    def delete_files_and_fail(table, *_, **__):
        for file in get_file_mtimes(table.path):
            Path(file).unlink()
        raise ConnectionError("the cluster went away")

    land_records(lake, APP, FEBRUARY, [app(boundary)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the cluster went away"
    ):
        patch.setattr(Table, "replace_partitions", delete_files_and_fail)
        process_available_files(lake, spells.zone_busy_spells)
    process_available_files(lake, spells.zone_busy_spells)

    assert collect_rows(spells.read_zone_busy_spells(lake)) == [
        (1, before, after, 3, 30.0)
    ]


def test_batch_rewrites_only_affected_month_partitions(lake):
    land_records(lake, APP, JANUARY, [app(fare=10.0), app("2033-01-01 00:00")])
    process_available_files(lake, rollups.rides_per_hour)
    unaffected_mtimes = get_file_mtimes(
        f"{RIDES_PER_HOUR.table(lake).path}/trip_month=2033-01-01"
    )
    land_records(lake, APP, FEBRUARY, [app(fare=30.0)])
    process_available_files(lake, rollups.rides_per_hour)

    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(lake.root).items()
    )
    assert_same_rows(
        RIDES_PER_HOUR.read(lake).select("ride_count", "avg_fare"),
        [(2, 20.0), (1, 10.0)],
    )


def test_large_backlog_is_split_into_multiple_batches(lake, monkeypatch):
    monkeypatch.setattr(raw_streams, "MAX_BATCH_BYTES", 1)
    land_records(lake, APP, JANUARY, [app(fare=10.0)])
    land_records(lake, APP, FEBRUARY, [app(fare=30.0)])
    process_available_files(lake, rollups.rides_per_hour)

    assert Path(lake.checkpoint("rides_per_hour"), "commits", "1").exists()
    assert collect_rows(RIDES_PER_HOUR.read(lake).select("ride_count", "avg_fare")) == [
        (2, 20.0)
    ]


def test_stream_rejects_file_with_missing_column(spark, lake):
    lake.raw("app_2024_01").overwrite(
        create_df(spark, "app_trips", [app()]).drop("trip_miles")
    )

    with pytest.raises(
        MissingColumnsError,
        match="app_2024_01.parquet lacks the needed columns: trip_miles",
    ):
        process_available_files(lake, silver.silver_trips)


def test_stream_upcasts_narrower_type_and_reports_incompatible_column(spark, lake):
    raw_df = create_df(spark, "metered_trips", [metered()])
    lake.raw("metered_2024_01").overwrite(
        raw_df.withColumn("passenger_count", raw_df.passenger_count.cast("int"))
    )
    process_available_files(lake, silver.silver_trips)
    assert silver.read_silver_trips(lake).count() == 1

    lake.raw("metered_2024_02").overwrite(
        create_df(spark, "metered_incoming", [metered()])
    )
    with pytest.raises(
        ChangedFileError, match="metered_2024_02 has passenger_count as double"
    ):
        process_available_files(lake, silver.silver_trips)


@pytest.mark.parametrize("job", RESULTS)
def test_stream_rejects_month_replaced_after_processing(spark, lake, job):
    feed, record = (APP, app()) if job == "late_trips" else (METERED, metered())
    land_records(lake, feed, JANUARY, [record] * 3)
    process_available_files(lake, STREAM_JOBS[job])
    land_again(
        lake, feed, JANUARY, create_df(spark, f"{feed.name}_trips", [record] * 2)
    )

    with pytest.raises(ChangedFileError, match=f"{feed.name}_2024_01 changed"):
        process_available_files(lake, STREAM_JOBS[job])


def test_running_stream_fails_on_replaced_month_and_rebuilds_after_checkpoint_reset(
    spark, lake, tmp_path
):
    land_records(lake, APP, JANUARY, [app()] * 3)
    process_available_files(lake, silver.silver_trips)
    land_records(lake, APP, FEBRUARY, [app()])
    process_available_files(lake, silver.silver_trips)
    existing_stream = silver.silver_trips(lake)
    land_again(lake, APP, JANUARY, create_df(spark, "app_trips", [app()] * 2))
    with pytest.raises(StreamingQueryException, match="app_2024_01 changed"):
        process_available_files(lake, lambda _: existing_stream)

    Path(lake.checkpoint("silver_trips")).rename(tmp_path / "old_progress")
    process_available_files(lake, silver.silver_trips)
    assert silver.read_silver_trips(lake).count() == 3


def test_gold_rejects_conflicting_writers(spark, lake, tmp_path):
    land_records(lake, APP, JANUARY, [app()] * 3)
    process_available_files(lake, rollups.rides_per_hour)
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(ConflictingWriterError, match="the stream rides_per_hour"):
        replace_month(lake, APP, JANUARY, create_df(spark, "app_trips", [app()] * 2))
    assert get_file_mtimes(lake.root) == mtimes_before

    Path(lake.checkpoint("rides_per_hour")).rename(tmp_path / "old_progress")
    load_month(lake, JANUARY)
    for job in (rollups.rides_per_hour, gold.gold_tables):
        with pytest.raises(ConflictingWriterError, match="batch loads"):
            process_available_files(lake, job)


def test_republished_file_is_retracted_once_without_reading_unchanged_files(
    spark, lake, monkeypatch
):
    land_records(lake, APP, JANUARY, [app()])
    land_records(
        lake, METERED, JANUARY, [metered(), metered("2009-01-01 00:10", route=(8, 9))]
    )
    land_records(lake, METERED, FEBRUARY, [metered("2024-02-10 09:00")])
    process_available_files(lake, gold.gold_tables)

    # Process each new part file in its own batch, and temporarily corrupt the unchanged file so any read of it fails.
    monkeypatch.setattr(raw_streams, "MAX_BATCH_BYTES", 1)
    land_again(
        lake,
        METERED,
        FEBRUARY,
        create_df(spark, "metered_trips", [metered(fare=0.0)]).coalesce(1),
    )
    land_again(
        lake,
        METERED,
        JANUARY,
        create_df(spark, "metered_trips", [metered(fare=20.0)] * 2).repartition(2),
    )
    original_contents = {
        Path(file): Path(file).read_bytes()
        for file in get_file_mtimes(lake.raw("app_2024_01").path)
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    process_available_files(lake, gold.gold_tables)
    delete_checkpoint_commit(
        lake,
        gold.JOB,
        max(
            int(file.name)
            for file in Path(lake.checkpoint(gold.JOB)).glob("commits/[0-9]*")
        ),
    )
    process_available_files(lake, gold.gold_tables)
    for file, content in original_contents.items():
        file.write_bytes(content)

    for rollup in ROLLUPS:
        assert_same_rows(
            rollup.read(lake),
            rollup.compute(as_totals(read_trips(spark, lake.root))).drop("trip_month"),
        )


@pytest.mark.parametrize("job", ["distinct_trips", "fare_reversals"])
def test_late_rows_are_compared_with_matching_trips_instead_of_whole_days(
    lake, monkeypatch, job
):
    def make_trip(day, minute=0, **overrides):
        return metered(
            datetime(2024, 1, 1, 8, minute) + timedelta(days=day), **overrides
        )

    for month, days in (
        (JANUARY, range(31)),
        (FEBRUARY, range(31, 60)),
        (MARCH, range(60, 91)),
    ):
        land_records(
            lake,
            METERED,
            month,
            [make_trip(day, minute) for day in days for minute in range(20)],
        )
    process_available_files(lake, STREAM_JOBS[job])

    compared_dfs = []
    original_call = DeduplicatingSink.__call__
    monkeypatch.setattr(
        DeduplicatingSink,
        "__call__",
        lambda *args: compared_dfs.append(original_call(*args)) or compared_dfs[-1],
    )
    land_records(
        lake, METERED, APRIL, [*map(make_trip, range(92)), make_trip(0, fare=-10.0)]
    )
    process_available_files(lake, STREAM_JOBS[job])

    assert [df.count() for df in compared_dfs] == [91]
    assert (
        RESULTS[job][0](lake).count()
        == {"distinct_trips": 91 * 20 + 1, "fare_reversals": 1}[job]
    )


def test_interrupted_landing_is_streamed_once_after_retry(spark, lake):
    lake.raw("app_2024_01").overwrite(
        create_df(spark, "app_trips", [app()]), finish=False
    )
    with pytest.raises(UnfinishedTableError, match="app_2024_01"):
        process_available_files(lake, silver.silver_trips)

    land_records(lake, APP, JANUARY, [app()])
    process_available_files(lake, silver.silver_trips)
    assert silver.read_silver_trips(lake).count() == 1


def test_trips_with_outlier_dates_share_a_partition_and_are_deduplicated(lake):
    outliers = [
        app("2002-12-31 08:00"),
        app("2024-02-01 08:00"),
        app("2033-03-03 08:00"),
    ]
    for month in (JANUARY, FEBRUARY):
        land_records(lake, APP, month, [app(), *outliers])
        process_available_files(lake, silver.distinct_trips)

    assert silver.read_distinct_trips(lake).count() == 4
    assert (
        len({Path(file).parent for file in get_file_mtimes(lake.path("silver"))}) == 2
    )


def test_reversal_alert_is_emitted_once_when_pair_is_matched(lake):
    alerts = []
    for month, fares in (
        (JANUARY, [-10.0]),
        (FEBRUARY, [10.0, 20.0]),
        (MARCH, [10.0, -10.0]),
    ):
        land_records(
            lake, METERED, month, [metered(fare=fare, vendorid=None) for fare in fares]
        )
        process_available_files(lake, reversals.fare_reversals)
        alerts.append(
            [
                alert.voided_fare
                for alert in reversals.read_fare_reversals(lake).collect()
            ]
        )

    assert alerts == [[], [10.0], [10.0]]


def test_future_trips_do_not_advance_watermark_and_diverted_trips_are_retained(lake):
    land_records(lake, APP, JANUARY, [app("2024-01-31 12:00"), app("2024-02-01 00:00")])
    process_available_files(lake, lateness.late_trips)
    land_records(
        lake,
        APP,
        FEBRUARY,
        [app("2024-01-29 12:00"), app("2024-01-29 11:59:59.999999")],
    )
    process_available_files(lake, lateness.late_trips)

    accepted_df, diverted_df = (
        lateness.trips_table(lake, name).read() for name in ("accepted", "diverted")
    )
    assert_same_rows(
        accepted_df.select("pickup_datetime"),
        [(to_datetime("2024-01-31 12:00"),), (to_datetime("2024-01-29 12:00"),)],
    )
    assert_same_rows(
        diverted_df.select("outcome", "pickup_datetime", "cutoff"),
        [
            ("future", to_datetime("2024-02-01 00:00"), None),
            (
                "late",
                to_datetime("2024-01-29 11:59:59.999999"),
                to_datetime("2024-01-29 12:00"),
            ),
        ],
    )


def test_out_of_order_month_uses_watermark_from_newer_month(lake):
    land_records(lake, APP, FEBRUARY, [app("2024-02-01 12:00")])
    process_available_files(lake, lateness.late_trips)
    land_records(lake, APP, JANUARY, [app("2024-01-31 12:00"), app("2024-01-05 12:00")])
    process_available_files(lake, lateness.late_trips)

    cutoff = to_datetime("2024-01-30 12:00")
    assert_same_rows(
        lateness.read_late_trips(lake).select("file_month", "outcome", "cutoff"),
        [
            (FEBRUARY, "accepted", None),
            (JANUARY, "accepted", cutoff),
            (JANUARY, "late", cutoff),
        ],
    )
