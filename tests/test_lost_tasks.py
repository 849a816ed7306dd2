"""Test that task failures and retries do not change results or reported row counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.checking import assert_same_rows, execute_sql
from triplake import APP
from triplake.feeds import TRIP_COLUMNS
from triplake.plans.silver import store_silver
from triplake.sketches.estimates import heavy_routes, trip_sample
from triplake.sources.dataset import read_feed, read_trips_with_row_id
from triplake.sources.scratch import checkpoint_and_measure
from triplake.sql_checks import load_sql


@pytest.fixture
def dying_once(tmp_path):
    """Provide a DataFrame transform that fails each task's first attempt after it has yielded its rows."""
    failure_marker = tmp_path / "a_task_died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("the executor went away")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_task_retries_do_not_duplicate_silver_rows_or_inflate_counts(
    spark, lake, sample_dir, dying_once
):
    rows_written = store_silver(
        lake, {APP: dying_once(read_feed(spark, sample_dir, APP))}
    )
    expected = execute_sql(sample_dir, load_sql("plans", "silver_app_trips"))

    assert rows_written == {"fhvhv": expected.num_rows}
    assert_same_rows(lake.silver(APP).read().select(*TRIP_COLUMNS), expected)


def test_task_retries_do_not_inflate_checkpoint_metrics(spark, dying_once):
    df, metrics = checkpoint_and_measure(
        dying_once(spark.range(100_000, numPartitions=2)), count=F.count("*")
    )

    assert df.count() == metrics["count"] == 100_000


@pytest.mark.parametrize(
    "job", [heavy_routes, lambda df: trip_sample(df, seed=1)], ids=["heavy", "sample"]
)
def test_task_retries_do_not_change_multi_pass_job_results(
    spark, sample_dir, dying_once, job
):
    trips_df = read_trips_with_row_id(spark, sample_dir)

    assert_same_rows(job(dying_once(trips_df)), job(trips_df))
