"""Job entry points that run against a data directory. Each builds a new lake in the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import APP, FEEDS, METERED, TRIP_COLUMNS, Feed
from triplake.operators.totals import as_totals
from triplake.plans import closing, cube, layout
from triplake.plans.backfill import backfill_month
from triplake.plans.deduplication import deduplicate_records, deduplicated_table
from triplake.plans.full_run import run_pipeline, iter_pipeline_steps
from triplake.plans.gold import (
    DOW_DEMAND,
    PROVIDER_SUMMARY,
    RIDES_PER_HOUR,
    TOP_ROUTES,
    Rollup,
    store_gold,
)
from triplake.plans.incremental import load_month, replace_month
from triplake.plans.reconciliation import reconcile_providers
from triplake.plans.silver import read_silver, store_silver
from triplake.plans.views import run_sql_query
from triplake.sources import dataset
from triplake.sources.constants import create_literal_df
from triplake.sources.lake import Lake
from triplake.sources.landing import land, require_landed
from triplake.sources.layouts import MISSING_COLUMNS, land_with_schema
from triplake.sources.raw_zone import list_monthly_files
from triplake.sources.scratch import checkpoint_reliably

TOP_ROUTE_COVERAGE_SQL = """
SELECT provider, trunc(date(pickup_datetime), 'month') AS trip_month, count(*) AS rides, sum(fare_amount) AS revenue,
       count(ride_count) AS top_route_rides, sum(nvl2(ride_count, fare_amount, 0D)) AS top_route_revenue
FROM trips LEFT JOIN top_routes USING (pickup_location_id, dropoff_location_id, provider)
GROUP BY ALL
"""


def _build_silver_lake(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> Lake:
    lake = Lake.scratch(spark)
    store_silver(lake, dataset.read_feeds(spark, data_dir, feeds))
    return lake


def _build_gold_from_silver(
    spark: SparkSession, data_dir: str, rollup: Rollup
) -> DataFrame:
    lake = _build_silver_lake(spark, data_dir)
    rollup.store(lake, as_totals(read_silver(lake)))
    return rollup.read(lake)


def land_raw_files(spark: SparkSession, data_dir: str, num_runs: int = 2) -> DataFrame:
    """Land the files listed in `source_files` `num_runs` times and return one status row per run and file."""
    lake = Lake.scratch(spark)
    sources = dataset.read_listed_sources(spark, data_dir)
    results = [
        (run, *result)
        for run in range(1, num_runs + 1)
        for result in land(lake, sources)
    ]
    return create_literal_df(
        spark,
        results,
        "run int, file_name string, status string, row_count bigint, error string",
    )


def land_changed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land `metered_trips` and the schema-drifted `metered_incoming` with one schema and return all months."""
    lake = Lake.scratch(spark)
    raw_dfs = [
        dataset.read_table(spark, data_dir, name)
        for name in ("metered_trips", "metered_incoming")
    ]
    sources = [
        source
        for df in raw_dfs
        for (source,) in dataset.get_sources_by_month(spark, {METERED: df}).values()
    ]
    land_with_schema(lake, METERED, sources, raw_dfs[0].schema)
    reader = spark.read.schema(f"{raw_dfs[0].schema.toDDL()}, {MISSING_COLUMNS} string")
    return reader.parquet(
        *[file.table.path for file in list_monthly_files(lake, METERED)]
    )


def silver_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the metered feed, write its silver table and return the stored trips."""
    return (
        _build_silver_lake(spark, data_dir, (METERED,))
        .silver(METERED)
        .read()
        .select(*TRIP_COLUMNS)
    )


def silver_app_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the app feed, write its silver table and return the stored trips."""
    return (
        _build_silver_lake(spark, data_dir, (APP,))
        .silver(APP)
        .read()
        .select(*TRIP_COLUMNS)
    )


def silver_trips_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables and return the union of their trips."""
    return read_silver(_build_silver_lake(spark, data_dir)).select(*TRIP_COLUMNS)


def gold_rides_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of ride counts, averages and revenue per provider, date and hour."""
    return _build_gold_from_silver(spark, data_dir, RIDES_PER_HOUR)


def gold_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of totals and averages per provider."""
    return _build_gold_from_silver(spark, data_dir, PROVIDER_SUMMARY)


def gold_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of the top 500 route and provider combinations by ride count."""
    return _build_gold_from_silver(spark, data_dir, TOP_ROUTES)


def gold_dow_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of ride count and average fare per day of week and provider."""
    return _build_gold_from_silver(spark, data_dir, DOW_DEMAND)


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every monthly file, build silver and gold, and return a summary of each table."""
    return run_pipeline(Lake.scratch(spark), dataset.get_all_sources(spark, data_dir))


def lake_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_step_prefix: str = "silver/fhvhv"
) -> DataFrame:
    """Interrupt a run after a table's first month, resume it, and reconcile silver with gold per provider."""
    lake = Lake.scratch(spark)
    sources = dataset.get_all_sources(spark, data_dir)
    for step in iter_pipeline_steps(lake, sources, resume=True, files_at_once=1):
        if step.startswith(stop_step_prefix):
            break
    run_pipeline(lake, sources, resume=True)
    return reconcile_providers(lake)


def query_stored_lake(
    spark: SparkSession, data_dir: str, query: str = TOP_ROUTE_COVERAGE_SQL
) -> DataFrame:
    """Run a SQL query on stored silver and gold. The default reports rides and revenue covered by the top routes."""
    if not TOP_ROUTES.table(Lake(spark, data_dir)).exists():
        scratch_lake = _build_silver_lake(spark, data_dir)
        store_gold(scratch_lake, read_silver(scratch_lake))
        data_dir = scratch_lake.root
    return run_sql_query(Lake(spark, data_dir), query)


def backfill_text_feed(
    spark: SparkSession, data_dir: str, month: date = date(2023, 12, 1)
) -> DataFrame:
    """Load the string-typed `app_backfill` export as the app file for `month` and return its silver trips."""
    lake = Lake.scratch(spark)
    backfill_month(
        lake, APP, month, dataset.read_table(spark, data_dir, "app_backfill")
    )
    return read_silver(lake).select(*TRIP_COLUMNS)


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month incrementally, rerun the latest load, and return the hourly gold table."""
    lake = Lake.scratch(spark)
    sources_by_month = dataset.get_sources_by_month(
        spark, dataset.read_feeds(spark, data_dir)
    )
    for month, sources in sources_by_month.items():
        require_landed(land(lake, sources))
        load_month(lake, month)
    if sources_by_month:
        load_month(lake, max(sources_by_month))
    else:
        run_pipeline(lake)
    return RIDES_PER_HOUR.read(lake)


def restate_metered_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `metered_restated` to a metered-only lake and return hourly gold with the previous ride counts."""
    lake = Lake.scratch(spark)
    run_pipeline(lake, dataset.get_all_sources(spark, data_dir, (METERED,)))
    join_keys = list(RIDES_PER_HOUR.keys)
    previous_df = checkpoint_reliably(
        RIDES_PER_HOUR.read(lake).selectExpr(
            *join_keys, "ride_count AS previous_ride_count"
        )
    )

    restated_df = dataset.read_table(spark, data_dir, "metered_restated")
    for month in dataset.file_months(restated_df):
        replace_month(lake, METERED, month, dataset.rows_of_month(restated_df, month))
    return (
        RIDES_PER_HOUR.read(lake)
        .join(previous_df, join_keys, "left")
        .fillna({"previous_ride_count": 0})
    )


def monthly_revenue_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly close with `metered_restated` applied and return reported, resent, voided and net revenue."""
    raw_feeds = dataset.read_feeds(spark, data_dir)
    restated_df = dataset.read_table(spark, data_dir, "metered_restated")
    raw_feeds[METERED] = closing.apply_restatements(raw_feeds[METERED], restated_df)
    return closing.close_books(Lake.scratch(spark), raw_feeds)


def partition_silver_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips partitioned by provider and date, and return per-partition statistics."""
    lake = Lake.scratch(spark)
    layout.store_trips_by_day(lake, dataset.read_trips(spark, data_dir))
    return layout.summarise_partitions(lake)


def trip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold cube over provider, month, hour and pickup zone, with all subtotals."""
    table = cube.cube_table(Lake.scratch(spark))
    table.overwrite(cube.trip_cube(dataset.read_trips(spark, data_dir)))
    return table.read()


def deduplicate_app_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated app feed and return each record's main columns, first file month and copy count."""
    table = deduplicated_table(Lake.scratch(spark), APP)
    table.overwrite(deduplicate_records(dataset.read_feed(spark, data_dir, APP)))
    return table.read().select(
        "hvfhs_license_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "base_passenger_fare",
        "first_file_month",
        "copies",
    )
