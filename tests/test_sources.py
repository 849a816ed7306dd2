from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, get_file_mtimes, collect_rows
from tests.records import (
    FEBRUARY,
    JANUARY,
    app,
    land_records,
    create_df,
    metered,
    monthly_source,
)
from triplake import APP, METERED
from triplake.operators.cleaning import MissingColumnsError
from triplake.plans.queries import land_raw_files
from triplake.session import object_store_settings, configure_object_store
from triplake.sources.dataset import (
    read_listed_sources,
    get_sources_by_month,
    read_feed,
)
from triplake.sources.landing import Source, land
from triplake.sources.layouts import (
    land_with_schema,
    read_schema_changes,
    get_canonical_schema,
)
from triplake.sources.raw_zone import list_monthly_files, read_monthly_files
from triplake.sources.scratch import get_scratch_dir
from triplake.sources.table import UnfinishedTableError
from triplake.streaming import silver
from triplake.streaming.replay import process_available_files


def make_numbered_df(spark, *partition_values):
    return spark.createDataFrame(
        list(enumerate(partition_values)), "number int, part string"
    )


def inject_failure(df):
    return df.withColumn(
        "number", F.expr("IF(number = 1, raise_error('lost the source'), number)")
    )


def test_overwrite_replaces_rows_and_clears_metadata(spark, lake):
    table = lake.table("gold", "numbers", partition_by=("part",))
    assert table.overwrite(make_numbered_df(spark, "a", "b")) == 2
    table.write_note("origin", "first")
    assert table.read_note("origin") == "first"

    assert table.overwrite(make_numbered_df(spark)) == 0
    assert table.read().dtypes == [("number", "int"), ("part", "string")]
    assert (table.read().count(), table.read_note("origin")) == (0, None)


def test_interrupted_overwrite_leaves_table_unfinished(spark, lake):
    table = lake.table("gold", "numbers", partition_by=("part",))
    table.overwrite(make_numbered_df(spark, "a"))
    with pytest.raises(Exception, match="lost the source"):
        table.overwrite(inject_failure(make_numbered_df(spark, "a", "b")))

    assert not table.is_finished()
    with pytest.raises(UnfinishedTableError):
        table.read()
    with pytest.raises(UnfinishedTableError):
        table.replace_partitions(make_numbered_df(spark, "a"), [])


def test_replace_partitions_upserts_and_deletes_only_affected_partitions(spark, lake):
    table = lake.table("gold", "numbers", partition_by=("part",))
    table.overwrite(make_numbered_df(spark, "kept", "changed", "emptied"))
    mtimes_before = get_file_mtimes(f"{table.path}/part=kept")

    assert (
        table.replace_partitions(
            make_numbered_df(spark, "changed", "added"), [("changed",), ("emptied",)]
        )
        == 2
    )
    assert_same_rows(table.read(), [(0, "kept"), (0, "changed"), (1, "added")])
    assert get_file_mtimes(f"{table.path}/part=kept") == mtimes_before


def test_failed_partition_replacement_preserves_existing_rows(spark, lake):
    table = lake.table("gold", "numbers", partition_by=("part",))
    table.overwrite(make_numbered_df(spark, "a"))
    with pytest.raises(Exception, match="lost the source"):
        table.replace_partitions(
            inject_failure(make_numbered_df(spark, "b", "a")), [("a",)]
        )

    assert collect_rows(table.read()) == [(0, "a")]


def test_table_is_unreadable_until_partially_replaced_partition_is_rewritten(
    spark, lake
):
    table = lake.table("gold", "numbers", partition_by=("part",))
    table.overwrite(make_numbered_df(spark, "a", "b"))
    with pytest.raises(ConnectionError), table.replacing([("a",)], table.schema()):
        raise ConnectionError("the cluster went away")
    table.replace_partitions(make_numbered_df(spark, "b"), [])
    with pytest.raises(UnfinishedTableError):
        table.read()

    table.replace_partitions(make_numbered_df(spark, "a"), [])
    assert_same_rows(table.read(), [(0, "a"), (0, "b")])


def test_landing_is_idempotent_and_matches_source(spark, lake, sample_dir):
    sources = read_listed_sources(spark, sample_dir)
    land(lake, sources)
    mtimes_before = get_file_mtimes(lake.root)
    land(lake, sources)

    assert get_file_mtimes(lake.root) == mtimes_before
    assert len(list(Path(lake.path("raw")).iterdir())) == 4
    source_df = read_feed(spark, sample_dir, METERED).filter(
        F.col("file_month") == JANUARY
    )
    assert_same_rows(lake.raw("metered_2024_01").read(), source_df)


def test_landing_reports_status_per_file_for_both_runs(spark, sample_dir):
    row_counts = {
        f"{feed.name}_{month:%Y_%m}": row_count
        for feed in (METERED, APP)
        for month, row_count in read_feed(spark, sample_dir, feed)
        .groupBy("file_month")
        .count()
        .collect()
    }
    expected = [
        (
            run,
            name,
            status if name in row_counts else "failed",
            row_counts.get(name),
            name not in row_counts,
        )
        for run, status in ((1, "landed"), (2, "skipped"))
        for name in [
            source.file_name for source in read_listed_sources(spark, sample_dir)
        ]
    ]
    assert_same_rows(
        land_raw_files(spark, sample_dir).withColumn(
            "error", F.col("error").isNotNull()
        ),
        expected,
    )


def test_failed_source_is_isolated_and_retried_on_next_run(spark, lake):
    df = make_numbered_df(spark, "a", "b", "c").coalesce(1)
    healthy_source = monthly_source(spark, APP, JANUARY, [app()])

    first_run = land(
        lake, [Source("flaky", lambda: inject_failure(df)), healthy_source]
    )
    assert [result.status for result in first_run] == ["failed", "landed"]
    assert not get_file_mtimes(lake.raw("flaky").path)

    second_run = land(lake, [Source("flaky", lambda: df), healthy_source])
    assert [(result.status, result.row_count) for result in second_run] == [
        ("landed", 3),
        ("skipped", 1),
    ]


def test_file_names_cannot_escape_raw_zone(spark, lake):
    # Synthetic unsafe names, covering path traversal and special characters.
    names = ["../silver/yellow", "_hidden", "", "a b*[c]:{d}", "zoë=1", "%2E"]
    results = land(
        lake, [Source(name, lambda: make_numbered_df(spark, "a")) for name in names]
    )

    assert {result.status for result in results} == {"landed"}
    assert [path.name for path in Path(lake.root).iterdir()] == ["raw"]
    assert [collect_rows(lake.raw(name).read()) for name in names] == [
        [(0, "a")]
    ] * len(names)


def test_rejects_duplicate_source_names(spark, lake):
    with pytest.raises(ValueError, match="app_2024_01"):
        land(lake, [monthly_source(spark, APP, JANUARY, [app()])] * 2)


def write_raw_file(lake, name, record):
    Path(lake.path("raw")).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([record]), lake.path("raw", f"{name}.parquet"))


def test_reads_externally_written_files_with_schema_drift(spark, lake):
    record = metered(passenger_count=2.0, PULocationID=7)
    del record["file_month"], record["pulocationid"]
    write_raw_file(lake, "yellow_2024_01", record)
    land_records(lake, METERED, FEBRUARY, [metered(airport_fee=1.75)])

    raw_df = read_monthly_files(spark, METERED, list_monthly_files(lake, METERED))
    assert_same_rows(
        raw_df.select("file_month", "pulocationid", "passenger_count"),
        [(JANUARY, 7, 2), (FEBRUARY, 1, 1)],
    )
    feed_df = read_feed(spark, lake.root, METERED).select(
        "file_month", "pulocationid", "vendorid", "airport_fee"
    )
    assert_same_rows(feed_df, [(JANUARY, 7, 1, None), (FEBRUARY, 1, 1, 1.75)])


def test_rejects_duplicate_month_across_feed_aliases(lake):
    write_raw_file(lake, "yellow_2024_13", metered())
    write_raw_file(lake, "yellow_2024_01", metered())
    assert [file.name for file in list_monthly_files(lake, METERED)] == [
        "yellow_2024_01"
    ]

    land_records(lake, METERED, JANUARY, [metered()])
    with pytest.raises(ValueError, match="metered_2024_01 and yellow_2024_01"):
        list_monthly_files(lake, METERED)


def test_missing_columns_error_includes_file_name(spark, lake):
    write_raw_file(
        lake,
        "yellow_2024_01",
        {k: v for k, v in metered().items() if k != "fare_amount"},
    )
    land_records(lake, METERED, FEBRUARY, [metered()])

    with pytest.raises(
        MissingColumnsError,
        match="yellow_2024_01.parquet lacks the needed columns: fare_amount",
    ):
        read_monthly_files(spark, METERED, list_monthly_files(lake, METERED))


def test_files_with_schema_drift_are_reported_landed_once_and_streamed(spark, lake):
    land_records(lake, METERED, JANUARY, [metered()])
    drifted_df = create_df(
        spark,
        "metered_incoming",
        [
            metered(passenger_count=2.0),
            metered(passenger_count=1.5, ratecodeid=2.0**63),
        ],
    )
    sources = [
        Source("metered_2024_02", lambda: drifted_df.drop("fare_amount")),
        Source("metered_2024_03", lambda: drifted_df),
    ]

    rejected, landed = land_with_schema(
        lake, METERED, sources, get_canonical_schema(lake, METERED)
    )
    assert (
        "metered_2024_02 lacks the needed columns: fare_amount" in rejected.error
        and landed.row_count == 2
    )
    assert read_schema_changes(lake, "metered_2024_03") == {
        "passenger_count": "retyped from double",
        "ratecodeid": "retyped from double",
        "store_and_fwd_flag": "missing",
        "meter_software": "extra",
    }
    stored_df = (
        lake.raw("metered_2024_03")
        .read()
        .select("passenger_count", "ratecodeid", "lost_columns")
    )
    assert_same_rows(
        stored_df, [(2, None, None), (None, None, "passenger_count,ratecodeid")]
    )

    mtimes_before = get_file_mtimes(lake.root)
    assert (
        land_with_schema(lake, METERED, sources, get_canonical_schema(lake, METERED))[
            1
        ].status
        == "skipped"
    )
    assert get_file_mtimes(lake.root) == mtimes_before
    process_available_files(lake, silver.silver_trips)
    assert silver.read_silver_trips(lake).count() == 2


def test_configures_object_store_on_running_session_from_env(spark, monkeypatch):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    keys = ("fs.s3a.endpoint", "fs.s3a.path.style.access")
    # The endpoint is a dummy value.
    monkeypatch.setenv("MINIO_ENDPOINT", "http://store.example:9000")
    configure_object_store(spark)
    actual = [hadoop_conf.get(key) for key in keys]
    for key in keys:
        hadoop_conf.unset(key)

    assert actual == ["http://store.example:9000", "true"]


def test_object_store_settings_skip_unset_or_empty_env_vars():
    # The endpoint and credentials are dummy values.
    environment = {
        "MINIO_ENDPOINT": "http://store.example:9000",
        "MINIO_ACCESS_KEY": "key",
        "MINIO_SECRET_KEY": "",
    }

    assert object_store_settings({}) == {}
    assert object_store_settings(environment) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.access.key": "key",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def session_stub(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_uses_local_disk_only_in_local_mode():
    assert (
        get_scratch_dir(
            session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_scratch_dir(session_stub("local[4]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session_stub("yarn", {}))


def test_multi_month_table_is_split_in_one_scan_and_not_rescanned_once_landed(
    spark, lake
):
    records = [
        app(fare=float(month), file_month=date(2024, month, day))
        for month in range(1, 9)
        for day in (1, 15)
    ]
    raw_df = create_df(spark, "app_trips", records)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for status, expected_scans in (("landed", 1), ("skipped", 0)):
        sources_by_month = get_sources_by_month(
            spark, {APP: raw_df.mapInArrow(count_rows, raw_df.schema)}
        )
        rows_read.value = 0
        results = land(lake, [source for (source,) in sources_by_month.values()])
        assert [result[:3] for result in results] == [
            (f"app_2024_0{month}", status, 2) for month in range(1, 9)
        ]
        assert rows_read.value == expected_scans * len(records)

    march_df = lake.raw("app_2024_03").read()
    assert march_df.dtypes == raw_df.dtypes
    assert_same_rows(march_df, raw_df.filter("base_passenger_fare = 3"))
